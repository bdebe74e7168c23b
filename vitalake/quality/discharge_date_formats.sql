WITH dates AS (
    SELECT
        *, READ_DATE(written) AS day,
        CASE
            WHEN written IS NULL THEN 'missing'
            WHEN day IS NULL THEN 'unreadable'
            WHEN contains(written, '-')
                THEN if(len(written) > 10, 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd')
            WHEN starts_with(written, strftime(day, '%d/%m/'))
                THEN if(len(written) > 10, 'dd/MM/yyyy HH:mm', 'dd/MM/yyyy')
            ELSE if(len(written) > 10, 'MM/dd/yyyy HH:mm', 'MM/dd/yyyy')
        END AS date_format
    FROM (
        SELECT source_name, 'egreso' AS column_name, egreso AS written FROM discharges
        UNION ALL SELECT source_name, 'ingre', ingre FROM discharges
    )
)
SELECT
    source_name, column_name, date_format, count(*) AS value_count,
    count(*) FILTER (date_format LIKE 'dd%' AND try_strptime(written[:10], '%m/%d/%Y') != day)
        AS ambiguous_count,
    min(day) AS first_date, max(day) AS last_date
FROM dates
GROUP BY ALL
