SELECT
    ent_resid, anio_ocur, grupo, count(*) AS early_deaths, sum(75 - edad)::BIGINT AS years_lost,
    people, CASE WHEN people > 0 THEN 100000 * years_lost / people END AS rate
FROM {{circulatory_deaths}}
LEFT JOIN cat_causes ON clave = causa_def
LEFT JOIN (
    SELECT clave_ent, ano, sum(people)::BIGINT AS people
    FROM {{municipal_age_bands}}
    WHERE age < 75
    GROUP BY ALL
) ON clave_ent = ent_resid AND ano = anio_ocur
WHERE anio_ocur BETWEEN 2015 AND 2024 AND edad < 75
GROUP BY ent_resid, anio_ocur, grupo, people
