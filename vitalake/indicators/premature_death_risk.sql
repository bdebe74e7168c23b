SELECT
    entidad, anio, sexo, count(*)::INTEGER AS band_count, sum(deaths)::BIGINT AS deaths,
    CASE WHEN count(*) = 8 THEN 1 - product(1 - least(5 * m / (1 + 2.5 * m), 1)) END AS risk
FROM (SELECT *, deaths / people AS m FROM {{strata_at_risk}})
WHERE anio <= 2024
    AND rango_edad IN ('30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69')
GROUP BY ALL
