-- The non-empty body lines of files with a usable header, as a map from column name to value.
WITH lines AS (
    SELECT *, if(kind = 'discharges', fields, comma_fields) AS cells
    FROM {{bronze_text_lines}}
    JOIN {{bronze_snapshots}} USING (file_name)
    WHERE file_name IN (SELECT file_name FROM {{bronze_file_layouts}} WHERE status = 'ok')
)
SELECT
    body.file_name, body.line_no, body.kind, body.is_newest,
    map_from_entries(
        list_transform(header.cells, lambda name, place: (lower(name), nullif(body.cells[place], '')))
    ) AS field
FROM lines AS body
JOIN lines AS header ON header.file_name = body.file_name AND header.is_header
WHERE NOT body.is_header AND body.line != ''
