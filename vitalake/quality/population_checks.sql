WITH expected AS (
    SELECT clave, ano, unnest(['HOMBRES', 'MUJERES']) AS sexo
    FROM (
        SELECT clave, unnest((SELECT list(DISTINCT ano) FROM population)) AS ano
        FROM (SELECT DISTINCT clave FROM population)
    )
    WHERE clave IS NOT NULL AND ano IS NOT NULL
),
found AS (
    SELECT
        clave, ano, sexo, count(*) AS row_count, first(pob_total) AS total,
        first(list_value(*COLUMNS('^pob_[0-9]'))) AS bands
    FROM population
    GROUP BY clave, ano, sexo
)
SELECT
    clave, ano, sexo,
    CASE
        WHEN found.row_count IS NULL THEN 'missing'
        WHEN found.row_count > 1 THEN 'repeated'
        WHEN total IS NULL OR list_count(bands) < 18 THEN 'null_count'
        WHEN total < 0 OR list_min(bands) < 0 THEN 'negative_count'
        WHEN total != list_sum(bands) THEN 'total_differs'
    END AS problem,
    coalesce(found.row_count, 0) AS row_count,
    CASE WHEN problem = 'total_differs' THEN total - list_sum(bands) END::BIGINT AS difference
FROM expected
LEFT JOIN found USING (clave, ano, sexo)
WHERE problem IS NOT NULL
