-- Every bronze line decoded and split, with its file's encoding and separator.
WITH trimmed AS (
    SELECT
        file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        bool_and(try(decode(raw_line)) IS NOT NULL) OVER (PARTITION BY file_name) AS is_utf8,
        regexp_replace(hex(raw_line), '0D$', '') AS digits
    FROM bronze_lines
),
decoded AS (
    SELECT
        file_name, line_no, is_header, if(is_utf8, 'UTF-8', 'ISO-8859-1') AS encoding,
        if(is_header, regexp_replace(digits, '^EFBBBF', ''), digits) AS body,
        if(is_utf8, try(decode(unhex(body))), LATIN_1(body)) AS line
    FROM trimmed
),
separated AS (
    SELECT
        * EXCLUDE (body),
        if(bool_or(is_header AND contains(line, '|')) OVER (PARTITION BY file_name), '|', ',')
            AS separator
    FROM decoded
)
SELECT
    *, COMMA_FIELDS(line) AS comma_fields,
    if(separator = '|', BAR_FIELDS(line), comma_fields) AS fields
FROM separated
