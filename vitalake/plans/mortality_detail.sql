SELECT
    ent_resid, nombre_entidades_residencia, anio_ocur, fecha_ocurr, fecha_nacim, sexo, edad,
    causa_def, descripcion_causa, tipo_defun, descripcion_tipo_def
FROM {{labelled_deaths}}
