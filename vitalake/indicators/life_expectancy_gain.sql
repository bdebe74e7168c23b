WITH bands AS (
    SELECT
        entidad, sexo, age, coalesce(everyone, 0) AS everyone, unnest([true, false]) AS all_causes,
        unnest([coalesce(everyone, 0), coalesce(others, 0)]) / nullif(greatest(exposure, 0), 0) AS m
    FROM (
        SELECT clave_ent AS entidad, sexo, age, rango_edad, sum(people) AS exposure
        FROM {{municipal_age_bands}}
        WHERE ano BETWEEN 2015 AND 2024 AND sexo IN ('HOMBRES', 'MUJERES')
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT
            ent_resid AS entidad, sexo, rango_edad, count(*) AS everyone,
            count(*) FILTER (causa_def NOT LIKE 'I%') AS others
        FROM {{complete_certificates}}
        WHERE anio_ocur BETWEEN 2015 AND 2024
        GROUP BY ALL
    ) USING (entidad, sexo, rango_edad)
),
life_tables AS (
    SELECT
        *,
        coalesce(product(exp(-5 * m)) OVER (
            PARTITION BY entidad, sexo, all_causes ORDER BY age
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) * CASE
            WHEN age = 85 THEN 1 / nullif(m, 0) WHEN m = 0 THEN 5 ELSE (1 - exp(-5 * m)) / m
        END AS lived
    FROM bands
)
SELECT
    entidad, sexo, sum(everyone) FILTER (all_causes)::BIGINT AS deaths,
    CASE WHEN count(lived) FILTER (all_causes) = 18 THEN sum(lived) FILTER (all_causes) END
        AS life_expectancy,
    CASE WHEN count(lived) FILTER (NOT all_causes) = 18 THEN sum(lived) FILTER (NOT all_causes) END
        AS expectancy_without_circulatory
FROM life_tables
GROUP BY ALL
