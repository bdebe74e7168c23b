WITH stays AS {{distinct_patient_stays}},
starts AS (
    SELECT DISTINCT paciente, ingre AS start_date
    FROM stays own
    WHERE NOT EXISTS (
        FROM stays earlier
        WHERE earlier.paciente = own.paciente AND earlier.ingre < own.ingre
            AND own.ingre <= earlier.egreso + if(earlier.motegre = 4, 1, 0)
    )
),
episodes AS (
    SELECT
        stays.paciente, start_date, max(egreso) AS end_date, count(*) AS stays,
        count(DISTINCT unidad) AS hospitals,
        first(unidad ORDER BY ingre, egreso, unidad) AS first_unidad,
        first(afecprin ORDER BY ingre, egreso, unidad) FILTER (afecprin LIKE 'I%') AS afecprin,
        count(*) FILTER (motegre = 5) > 0 AS died
    FROM stays ASOF JOIN starts ON stays.paciente = starts.paciente AND ingre >= start_date
    GROUP BY stays.paciente, start_date
)
SELECT
    paciente, (row_number() OVER history)::INTEGER AS episode_no, * EXCLUDE (paciente),
    (start_date - lag(end_date) OVER history)::INTEGER AS days_since_previous
FROM episodes
WINDOW history AS (PARTITION BY paciente ORDER BY start_date)
