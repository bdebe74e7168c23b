WITH records AS {{stay_records}},
steps AS (
    SELECT
        source_name, snapshot_date AS new_date,
        lag(snapshot_date) OVER (PARTITION BY source_name ORDER BY snapshot_date) AS old_date
    FROM (SELECT DISTINCT source_name, snapshot_date FROM records)
    QUALIFY old_date IS NOT NULL
),
stays AS (
    SELECT DISTINCT ON (source_name, snapshot_date, id)
        source_name, snapshot_date, id, to_json(content) AS content
    FROM records
    WHERE id IS NOT NULL
    ORDER BY first_load DESC, line_no DESC
),
sides AS (SELECT * FROM stays JOIN steps USING (source_name))
SELECT
    source_name, old_date, new_date, id,
    CASE
        WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'withdrawn' ELSE 'corrected'
    END AS change,
    CASE WHEN change = 'corrected' THEN array_to_string(list_filter(
        json_keys(earlier.content),
        lambda name: (earlier.content ->> name) IS DISTINCT FROM (later.content ->> name)
    ), ';') END AS changed_columns
FROM (SELECT * FROM sides WHERE snapshot_date = old_date) AS earlier
FULL JOIN (SELECT * FROM sides WHERE snapshot_date = new_date) AS later
    USING (source_name, old_date, new_date, id)
WHERE earlier.content IS DISTINCT FROM later.content
