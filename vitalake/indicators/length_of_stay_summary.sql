SELECT
    anio, grupo, rango_edad, count(*) AS stays, sum(dias_esta)::BIGINT AS bed_days,
    avg(dias_esta) AS mean_days,
    list_sort(list(dias_esta))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(dias_esta))[(9 * count(*) + 9) // 10] AS p90_days,
    max(dias_esta) AS max_days
FROM {{circulatory_stays}}
LEFT JOIN cat_causes ON clave = afecprin
WHERE dias_esta >= 0
GROUP BY anio, grupo, rango_edad
