WITH discharges AS (
    SELECT *, file_name AS source_name, NULL::DATE AS snapshot_date, NULL::BIGINT AS line_no
    FROM {{discharge_files_union}}
    WHERE file_name IN (SELECT file_name FROM {{bronze_snapshots}} WHERE is_newest)
)
SELECT source_name AS file_name, * EXCLUDE (source_name, line_no) FROM {{traced_discharge_detail}}
