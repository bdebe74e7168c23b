WITH stacked (anio, entidad, sexo, died, discharged, living) AS (
    SELECT anio_ocur, ent_resid, sexo, total_muertes, 0, NULL FROM {{mortality_counts}}
    UNION ALL SELECT anio_analisis, id_estado, sexo, 0, total_egresos, NULL FROM {{discharge_counts}}
    UNION ALL SELECT ano, clave_ent, sexo, 0, 0, pob_total FROM {{population_totals}}
)
SELECT
    level, anio, entidad, sexo, sum(died)::BIGINT AS deaths, sum(discharged)::BIGINT AS discharges,
    sum(living)::BIGINT AS people,
    CASE WHEN people > 0 THEN 100000 * sum(died) / people END AS death_rate,
    CASE WHEN people > 0 THEN 100000 * sum(discharged) / people END AS discharge_rate
FROM (
    SELECT 'entity_sex' AS level, * FROM stacked
    UNION ALL SELECT 'entity', * REPLACE (NULL AS sexo) FROM stacked
    UNION ALL SELECT 'sex', * REPLACE (NULL AS entidad) FROM stacked
    UNION ALL SELECT 'nation', * REPLACE (NULL AS entidad, NULL AS sexo) FROM stacked
)
WHERE anio BETWEEN 2015 AND 2024
GROUP BY level, anio, entidad, sexo
