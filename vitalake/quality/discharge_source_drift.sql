WITH counts AS (
    SELECT source_name, column_name, n AS code, count(*) AS uses
    FROM (
        SELECT source_name, column_name, READ_INT(text) AS n
        FROM discharges
        UNPIVOT INCLUDE NULLS (
            text FOR column_name IN (cveedad, nacioen, sexo, motegre, vez, mes_estadistico)
        )
    )
    GROUP BY ALL
),
shares AS (
    SELECT
        *, sum(uses) OVER own AS row_count, uses / sum(uses) OVER own AS here,
        (sum(uses) OVER (PARTITION BY column_name, code) - uses)
            / nullif(sum(uses) OVER (PARTITION BY column_name) - sum(uses) OVER own, 0) AS elsewhere
    FROM counts
    WINDOW own AS (PARTITION BY source_name, column_name)
)
SELECT
    source_name, column_name, row_count::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (code IS NULL), 0)::BIGINT AS uncoded_count,
    1 - sum(least(here, elsewhere)) FILTER (elsewhere IS NOT NULL) AS distance,
    last(code ORDER BY here - elsewhere, code NULLS FIRST) FILTER (here > elsewhere) AS excess_code
FROM shares
GROUP BY ALL
