WITH dated AS (
    SELECT ent_resid, date_trunc('month', fecha_ocurr)::DATE AS died_in
    FROM {{circulatory_deaths}}
    WHERE year(fecha_ocurr) BETWEEN 2015 AND 2024
),
months AS (
    SELECT
        ent_resid, month_start, count(*) FILTER (died_in = month_start) AS observed,
        count(*) FILTER (year(died_in) < 2020 AND month(died_in) = month(month_start)) / 5 AS expected
    FROM (
        SELECT
            *, unnest(range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM dated
    )
    GROUP BY ent_resid, month_start
)
SELECT
    *, observed / nullif(expected, 0) AS ratio,
    (sum(observed) OVER so_far)::BIGINT AS observed_to_date,
    sum(expected) OVER so_far AS expected_to_date
FROM months
WINDOW so_far AS (PARTITION BY ent_resid ORDER BY month_start)
