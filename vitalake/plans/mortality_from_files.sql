WITH deaths AS (
    SELECT
        file_name, field['causa_def'] AS causa_def, READ_INT(field['ent_resid']) AS ent_resid,
        READ_INT(field['sexo']) AS sexo, READ_INT(field['edad']) AS edad,
        READ_INT(field['dia_ocurr']) AS dia_ocurr, READ_INT(field['dia_nacim']) AS dia_nacim,
        READ_INT(field['mes_ocurr']) AS mes_ocurr, READ_INT(field['mes_nacim']) AS mes_nacim,
        READ_INT(field['anio_ocur']) AS anio_ocur, READ_INT(field['anio_nacim']) AS anio_nacim,
        READ_INT(field['tipo_defun']) AS tipo_defun
    FROM {{bronze_records}}
    WHERE kind = 'mortality' AND is_newest
)
SELECT
    file_name, ent_resid, nombre_entidades_residencia, anio_ocur, fecha_ocurr, fecha_nacim, sexo,
    edad, causa_def, descripcion_causa, tipo_defun, descripcion_tipo_def
FROM {{labelled_deaths}}
