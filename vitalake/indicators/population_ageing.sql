WITH pyramid AS (
    SELECT
        clave_ent, ano, regexp_extract(rango_edad, '^[0-9]+')::INTEGER AS age,
        sum(greatest(poblacion_total, 0)) AS size
    FROM {{population_by_age_band}}
    WHERE ano IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT
        *, sum(size) OVER (PARTITION BY clave_ent, ano ORDER BY age) AS reached,
        sum(size) OVER (PARTITION BY clave_ent, ano) AS everyone
    FROM pyramid
)
SELECT
    clave_ent, ano, sum(size)::BIGINT AS people,
    sum(size) FILTER (age >= 65) / nullif(people, 0) AS share_65_up,
    sum(size) FILTER (age < 15 OR age >= 65) / nullif(sum(size) FILTER (age BETWEEN 15 AND 64), 0)
        AS dependency_ratio,
    first(age + 5 * (everyone / 2 - (reached - size)) / size ORDER BY age)
        FILTER (everyone > 0 AND 2 * reached >= everyone) AS median_age
FROM running
GROUP BY clave_ent, ano
