WITH certificates AS (
    SELECT *, [dia_ocurr, mes_ocurr, anio_ocur, dia_nacim, mes_nacim, anio_nacim] AS parts
    FROM deaths
),
cells AS (
    SELECT
        ent_resid, anio_regis, unnest(parts) AS cell,
        unnest(['dia_ocurr', 'mes_ocurr', 'anio_ocur', 'dia_nacim', 'mes_nacim', 'anio_nacim'])
            AS column_name,
        len(list_filter(parts, lambda part: part NOT IN (99, 999, 9999))) AS known_parts
    FROM certificates
)
SELECT
    ent_resid, anio_regis, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell IN (99, 999, 9999)) AS sentinel_count,
    count(*) FILTER (known_parts = 5 AND coalesce(cell, 99) IN (99, 999, 9999))
        AS only_unknown_count,
    (null_count + sentinel_count) / row_count AS unknown_share
FROM cells
GROUP BY ent_resid, anio_regis, column_name
