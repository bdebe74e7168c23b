-- Each factor's effect is its mean contribution over the six orders in which three can change.
WITH bands AS (
    SELECT
        entidad, sexo, old.deaths AS first_deaths, new.deaths AS last_deaths,
        [sum(old.people) OVER whole, sum(new.people) OVER whole] AS size,
        [old.people / sum(old.people) OVER whole, new.people / sum(new.people) OVER whole] AS part,
        [old.deaths / old.people, new.deaths / new.people] AS rate
    FROM {{strata_at_risk}} AS old
    JOIN {{strata_at_risk}} AS new USING (entidad, sexo, rango_edad)
    WHERE old.anio = 2015 AND new.anio = 2024
    WINDOW whole AS (PARTITION BY entidad, sexo)
)
SELECT
    entidad, sexo,
    (sum(first_deaths) // 6)::BIGINT AS first_deaths, (sum(last_deaths) // 6)::BIGINT AS last_deaths,
    sum((size[2] - size[1]) * part[one] * rate[other]) / 6 AS growth_effect,
    sum((part[2] - part[1]) * size[one] * rate[other]) / 6 AS ageing_effect,
    sum((rate[2] - rate[1]) * size[one] * part[other]) / 6 AS risk_effect
FROM (SELECT *, unnest([1, 1, 1, 2, 2, 2]) AS one, unnest([1, 1, 2, 1, 2, 2]) AS other FROM bands)
GROUP BY ALL
