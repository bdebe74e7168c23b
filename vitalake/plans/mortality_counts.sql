SELECT
    ent_resid, nombre_entidades_residencia, anio_ocur, sexo, AGE_BAND(edad) AS rango_edad,
    count(*) AS total_muertes
FROM {{mortality_detail}}
WHERE anio_ocur BETWEEN 2015 AND 2024
GROUP BY ALL
