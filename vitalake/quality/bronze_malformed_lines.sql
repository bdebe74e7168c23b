WITH counted AS (
    SELECT
        file_name, line_no, line, column_count AS expected_fields, split(line, '"') AS pieces,
        if(line = '', 0, 1 + list_sum(list_transform(
            pieces, lambda piece, place: place % 2 * (len(split(piece, layout.separator)) - 1)
        )))::INTEGER AS found_fields
    FROM {{bronze_text_lines}}
    JOIN {{bronze_file_layouts}} AS layout USING (file_name)
    JOIN {{bronze_snapshots}} USING (file_name)
    WHERE NOT is_header AND status = 'ok' AND kind != 'other'
)
SELECT
    file_name, line_no,
    CASE
        WHEN line = '' THEN 'empty_line'
        WHEN len(pieces) % 2 = 0 THEN 'open_quote'
        WHEN found_fields < expected_fields THEN 'too_few_fields'
        WHEN found_fields > expected_fields THEN 'too_many_fields'
    END AS problem,
    expected_fields, found_fields
FROM counted
WHERE problem IS NOT NULL
