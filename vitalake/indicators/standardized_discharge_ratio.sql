WITH strata AS (
    SELECT stratum.*, coalesce(total_egresos, 0) AS stays
    FROM {{strata_at_risk}} AS stratum
    LEFT JOIN {{discharge_counts}} AS counted
        ON id_estado = entidad AND anio_analisis = anio
        AND counted.sexo = stratum.sexo AND counted.rango_edad = stratum.rango_edad
    WHERE anio <= 2024
),
nation AS (SELECT anio, sexo, rango_edad, sum(stays) / sum(people) AS rate FROM strata GROUP BY ALL)
SELECT
    entidad, anio, sum(stays)::BIGINT AS observed, sum(people * rate) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM strata
JOIN nation USING (anio, sexo, rango_edad)
GROUP BY entidad, anio
