SELECT
    ent_resid, anio_ocur, count(*) AS deaths,
    count(*) FILTER (edad % 10 IN (0, 5)) AS heaped_deaths,
    100 * heaped_deaths / (count(*) / 5) AS whipple_index
FROM deaths
WHERE edad BETWEEN 4023 AND 4062 AND ent_resid <= 32 AND anio_ocur NOT IN (99, 999, 9999)
GROUP BY ent_resid, anio_ocur
