WITH kept AS (SELECT source_name, entidad, anio FROM {{circulatory_stays}}),
sources AS (
    SELECT source_name, anio AS source_year
    FROM kept
    GROUP BY source_name, anio
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, anio DESC) = 1
)
SELECT
    entidad, anio, count(*) AS stays, count(*) FILTER (source_year > anio) AS late_stays,
    late_stays / stays AS late_share
FROM kept
JOIN sources USING (source_name)
GROUP BY entidad, anio
