WITH records AS {{stay_records}},
snapshots AS (
    SELECT *, row_number() OVER later AS edition, lead(snapshot_date) OVER later AS superseded
    FROM (SELECT DISTINCT source_name, snapshot_date FROM records)
    WINDOW later AS (PARTITION BY source_name ORDER BY snapshot_date)
),
stays AS (
    SELECT DISTINCT ON (source_name, snapshot_date, id) source_name, snapshot_date, id, content
    FROM records
    WHERE id IS NOT NULL
    ORDER BY first_load DESC, line_no DESC
),
runs AS (
    SELECT
        *,
        edition - row_number() OVER (PARTITION BY source_name, id, content ORDER BY edition) AS run
    FROM stays
    JOIN snapshots USING (source_name, snapshot_date)
)
SELECT source_name, id, valid_from, valid_to, content.*
FROM (
    SELECT
        source_name, id, content, min(snapshot_date) AS valid_from,
        last(superseded ORDER BY edition) AS valid_to
    FROM runs
    GROUP BY source_name, id, content, run
)
