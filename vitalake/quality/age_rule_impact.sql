SELECT
    anio_ocur,
    CASE WHEN legacy < 5 THEN '0-4' ELSE coalesce(AGE_BAND(legacy), '85+') END AS legacy_band,
    rango_edad, count(*) AS deaths, count(*) FILTER (legacy IS DISTINCT FROM edad) AS age_differs
FROM (
    SELECT
        *,
        CASE
            WHEN starts_with(age_code::VARCHAR, '4') THEN age_code - 4000
            WHEN age_code > 120 THEN NULL
            ELSE 0
        END AS legacy
    FROM {{circulatory_deaths}}
)
GROUP BY ALL
