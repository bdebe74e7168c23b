WITH counted (dataset, entidad, anio, category, record_count) AS (
    SELECT 'deaths', ent_resid, anio_ocur, left(causa_def, 3), count(*)
    FROM {{circulatory_deaths}} GROUP BY ALL
    UNION ALL SELECT 'discharges', entidad, anio, left(afecprin, 3), count(*)
    FROM {{circulatory_stays}} GROUP BY ALL
)
SELECT
    dataset, entidad, anio, category, nombre, record_count,
    rank() OVER (PARTITION BY dataset, entidad, anio ORDER BY record_count DESC)::INTEGER AS place,
    record_count / sum(record_count) OVER (PARTITION BY dataset, entidad, anio) AS share
FROM counted
LEFT JOIN cat_causes ON clave = category
QUALIFY place <= 10
