WITH reported AS (
    SELECT unidad, 12 * year(left_on) + month(left_on) - 1 AS month_no
    FROM (SELECT unidad, READ_DATE(egreso) AS left_on FROM discharges)
    WHERE unidad IS NOT NULL AND left_on IS NOT NULL
),
calendar AS (
    SELECT
        unidad, count(*) AS stays, max(month_no) - min(month_no) + 1 AS months,
        unnest(range(min(month_no), max(month_no))) AS month_no
    FROM reported
    GROUP BY unidad
),
silent AS (
    SELECT
        *, make_date(month_no // 12, month_no % 12 + 1, 1) AS month_start,
        month_no - row_number() OVER (PARTITION BY unidad ORDER BY month_no) AS gap
    FROM calendar
    ANTI JOIN reported USING (unidad, month_no)
)
SELECT
    unidad, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INTEGER AS silent_months, count(*) * stays / months AS expected_stays
FROM silent
GROUP BY unidad, gap, stays, months
HAVING expected_stays >= 5
