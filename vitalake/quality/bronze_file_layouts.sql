WITH headers AS (
    SELECT
        *, list_transform(fields, lambda name: upper(name)) AS names,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN list_unique(names) < len(names) THEN 'duplicate_column'
            ELSE 'ok'
        END AS status
    FROM {{bronze_text_lines}}
    WHERE is_header
)
SELECT
    file_name, encoding,
    CASE WHEN line != '' THEN separator END AS separator,
    CASE WHEN line != '' THEN array_to_string(names, ';') END AS column_names,
    if(line = '', 0, len(names))::INTEGER AS column_count,
    status,
    CASE WHEN status = 'ok' AND file_name LIKE '%egreso%' THEN coalesce(array_to_string(list_filter(
        [
            'ID', 'EGRESO', 'INGRE', 'DIAS_ESTA', 'CVEEDAD', 'EDAD', 'NACIOEN', 'SEXO', 'ENTIDAD',
            'MOTEGRE', 'AFECPRIN', 'VEZ', 'MES_ESTADISTICO'
        ],
        lambda name: NOT list_contains(names, name)
    ), ';'), '') END AS missing_columns
FROM headers
