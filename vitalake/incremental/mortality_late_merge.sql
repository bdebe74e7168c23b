SELECT
    ent_resid, anio_ocur, sexo, rango_edad,
    count(*) FILTER (anio_regis <= 2020) AS first_count,
    count(*) FILTER (anio_regis > 2020 OR anio_regis IS NULL) AS added_count,
    count(DISTINCT coalesce(anio_regis, 0)) FILTER (anio_regis > 2020 OR anio_regis IS NULL)::INTEGER
        AS batch_count,
    count(*) AS total_muertes
FROM {{circulatory_deaths}}
WHERE anio_ocur BETWEEN 2015 AND 2024
GROUP BY ALL
