SELECT
    anio_ocur, sexo, rango_edad, capitulo, count(*) AS deaths,
    count(*) / sum(count(*)) OVER (PARTITION BY anio_ocur, sexo, rango_edad) AS share
FROM {{complete_certificates}}
LEFT JOIN cat_causes ON clave = causa_def
WHERE anio_ocur BETWEEN 2015 AND 2024
GROUP BY anio_ocur, sexo, rango_edad, capitulo
