WITH nights AS (
    SELECT unidad, year(day)::INTEGER AS anio, day::DATE AS night, count(*) AS beds
    FROM (
        SELECT unidad, unnest(range(ingre, egreso, INTERVAL 1 DAY)) AS day
        FROM {{circulatory_stays}}
        WHERE unidad IS NOT NULL AND dias_esta > 0 AND dias_esta = egreso - ingre
    )
    GROUP BY ALL
)
SELECT
    unidad, anio, sum(beds)::BIGINT AS bed_days, max(beds) AS peak_beds,
    min(night) FILTER (beds = peak) AS peak_date,
    count(*) FILTER (beds = peak)::INTEGER AS days_at_peak
FROM (SELECT *, max(beds) OVER (PARTITION BY unidad, anio) AS peak FROM nights)
GROUP BY ALL
