SELECT
    ent_resid, date_trunc('month', fecha_ocurr)::DATE AS month_start, count(*) AS deaths,
    count(*) FILTER (anio_regis > anio_ocur AND anio_regis != 9999) AS late_deaths, people,
    CASE WHEN people > 0 THEN 100000 * count(*) / people END AS rate
FROM {{circulatory_deaths}}
LEFT JOIN (SELECT clave_ent, ano, sum(pob_total)::BIGINT AS people FROM population GROUP BY ALL)
    ON clave_ent = ent_resid AND ano = anio_ocur
WHERE fecha_ocurr IS NOT NULL
GROUP BY ent_resid, month_start, people
