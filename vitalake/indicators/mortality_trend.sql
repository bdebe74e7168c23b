SELECT
    entidad, sexo, count(y)::INTEGER AS year_count,
    CASE WHEN count(y) >= 3 THEN exp(regr_slope(y, anio)) END AS yearly_factor,
    CASE WHEN count(y) >= 3 THEN exp(regr_intercept(y, anio) + 2024 * regr_slope(y, anio)) END
        AS fitted_rate_2024
FROM (
    SELECT *, CASE WHEN standardized_rate > 0 THEN ln(standardized_rate) END AS y
    FROM {{age_standardized_mortality}}
)
GROUP BY ALL
