WITH delays AS (
    SELECT
        ent_resid, anio_ocur,
        CASE WHEN mes_regis BETWEEN 1 AND 12 AND anio_regis BETWEEN 1 AND 9998
            AND [anio_regis, mes_regis] >= [anio_ocur, mes_ocurr]
            THEN 12 * (anio_regis - anio_ocur) + mes_regis - mes_ocurr
        END AS delay_months,
        count(*) AS deaths
    FROM {{circulatory_deaths}}
    WHERE anio_ocur BETWEEN 2015 AND 2024 AND fecha_ocurr IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(deaths) OVER (PARTITION BY ent_resid, anio_ocur ORDER BY delay_months)
        / sum(deaths) OVER (PARTITION BY ent_resid, anio_ocur) AS registered_share
FROM delays
WHERE delay_months IS NOT NULL
UNION ALL SELECT *, NULL FROM delays WHERE delay_months IS NULL
