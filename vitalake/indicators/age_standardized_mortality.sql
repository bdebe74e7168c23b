WITH strata AS (SELECT * FROM {{strata_at_risk}} WHERE anio <= 2024),
standard AS (SELECT rango_edad, sum(people)::DOUBLE AS w FROM strata WHERE anio = 2020 GROUP BY ALL)
SELECT
    entidad, anio, sexo, count(*)::INTEGER AS band_count, sum(deaths)::BIGINT AS deaths,
    100000 * sum(w * deaths / people) / sum(w) AS standardized_rate,
    100000 * sqrt(sum(w * w * deaths / people / people)) / sum(w) AS standard_error
FROM strata
LEFT JOIN standard USING (rango_edad)
GROUP BY ALL
