WITH records AS (SELECT * FROM {{stay_records}} WHERE id IS NOT NULL),
latest AS (
    SELECT DISTINCT ON (source_name, id) * FROM records
    ORDER BY snapshot_date DESC, first_load DESC, line_no DESC
),
original AS (
    SELECT DISTINCT ON (source_name, id) source_name, id, content AS first_content FROM records
    WHERE first_load
    ORDER BY snapshot_date DESC, line_no DESC
)
SELECT
    source_name, id, snapshot_date,
    CASE
        WHEN original.id IS NULL THEN 'inserted'
        WHEN content IS DISTINCT FROM first_content THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    content.*
FROM latest
LEFT JOIN original USING (source_name, id)
