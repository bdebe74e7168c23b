WITH files AS (
    SELECT
        file_name,
        try_strptime(regexp_extract(file_name, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE
            AS snapshot_date,
        count(*) AS line_count, sum(octet_length(raw_line))::BIGINT AS byte_count
    FROM bronze_lines
    GROUP BY ALL
)
SELECT
    file_name, if(snapshot_date IS NULL, file_name, left(file_name, -13)) AS source_name,
    snapshot_date,
    CASE
        WHEN file_name LIKE '%egreso%' THEN 'discharges'
        WHEN file_name LIKE 'mortalidad%' THEN 'mortality'
        WHEN file_name LIKE 'poblacion%' THEN 'population'
        ELSE 'other'
    END AS kind,
    snapshot_date IS NOT DISTINCT FROM max(snapshot_date) OVER (PARTITION BY source_name)
        AS is_newest,
    line_count, byte_count
FROM files
