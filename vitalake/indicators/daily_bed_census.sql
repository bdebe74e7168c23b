WITH stays AS (
    SELECT entidad, ingre, egreso FROM {{circulatory_stays}}
    WHERE dias_esta >= 0 AND dias_esta = egreso - ingre
),
events (entidad, day, kind) AS (
    SELECT entidad, ingre, 'in' FROM stays
    UNION ALL SELECT entidad, egreso, 'out' FROM stays
    UNION ALL SELECT entidad, unnest(range(ingre, egreso, INTERVAL 1 DAY)), 'night' FROM stays
    UNION ALL SELECT entidad, unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY)), ''
    FROM (SELECT DISTINCT entidad FROM stays)
)
SELECT
    entidad, day::DATE AS census_date, count(*) FILTER (kind = 'in') AS admitted,
    count(*) FILTER (kind = 'out') AS discharged, count(*) FILTER (kind = 'night') AS in_hospital
FROM events
WHERE year(day) BETWEEN 2015 AND 2024
GROUP BY ALL
