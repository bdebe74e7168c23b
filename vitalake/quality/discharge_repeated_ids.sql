SELECT
    source_name, id, count(*) AS row_count, count(DISTINCT content) AS version_count,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM {{stay_records}}
WHERE first_load AND id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
