WITH slashed AS (
    SELECT
        text, try_strptime(text[:10], '%d/%m/%Y')::DATE AS day_first,
        try_strptime(text[:10], '%m/%d/%Y')::DATE AS month_first
    FROM (SELECT DISTINCT unnest([ingre, egreso]) AS text FROM discharges)
    WHERE contains(text, '/') AND READ_DATE(text) IS NOT NULL
),
sources AS (
    SELECT source_name
    FROM (SELECT source_name, unnest([ingre, egreso]) AS text FROM discharges)
    JOIN slashed USING (text)
    GROUP BY ALL
    HAVING count(*) FILTER (day_first IS NULL) > count(*) FILTER (month_first IS NULL)
),
repaired AS (
    SELECT
        source_name, line_no, ingre, egreso, dias_esta,
        coalesce(arrival.month_first, ingre) AS repaired_ingre,
        coalesce(departure.month_first, egreso) AS repaired_egreso
    FROM {{circulatory_stays}}
    JOIN sources USING (source_name)
    LEFT JOIN slashed AS arrival ON arrival.text = raw.ingre
    LEFT JOIN slashed AS departure ON departure.text = raw.egreso
)
SELECT
    * EXCLUDE (dias_esta),
    coalesce(dias_esta = egreso - ingre, false) AS length_fitted,
    coalesce(dias_esta = repaired_egreso - repaired_ingre, false) AS length_fits
FROM repaired
WHERE repaired_ingre != ingre OR repaired_egreso != egreso
