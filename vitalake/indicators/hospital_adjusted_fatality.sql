SELECT
    unidad, count(*) AS stays, count(*) FILTER (motegre = 5) AS deaths, deaths / stays AS fatality,
    sum(risk) AS expected, deaths / nullif(expected, 0) AS ratio
FROM (
    SELECT
        unidad, motegre,
        avg((motegre = 5)::INTEGER) OVER (PARTITION BY left(afecprin, 3), sexo, rango_edad) AS risk
    FROM {{circulatory_stays}}
    WHERE unidad IS NOT NULL AND motegre BETWEEN 1 AND 6
)
GROUP BY unidad
