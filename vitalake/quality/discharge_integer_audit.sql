WITH cells AS (
    SELECT *, READ_INT(cell) AS number, regexp_full_match(cell, ' *[+-]?[0-9]+ *') AS has_shape
    FROM (
        SELECT
            source_name,
            unnest(['id', 'dias_esta', 'cveedad', 'edad', 'entidad', 'vez', 'mes_estadistico'])
                AS column_name,
            unnest([id, dias_esta, cveedad, edad, entidad, vez, mes_estadistico]) AS cell
        FROM discharges
    )
)
SELECT
    source_name, column_name, count(*) FILTER (cell IS NULL) AS null_count,
    count(number) AS readable_count,
    count(*) FILTER (has_shape AND number IS NULL) AS overflow_count,
    count(*) FILTER (NOT has_shape) AS malformed_count,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
