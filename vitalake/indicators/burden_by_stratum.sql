WITH strata AS (
    SELECT
        entidad, descrip AS nombre_entidad, anio, sexo, rango_edad,
        sum(died)::BIGINT AS total_muertes, sum(discharged)::BIGINT AS total_egresos,
        sum(people)::BIGINT AS poblacion_total
    FROM (
        SELECT ent_resid, anio_ocur, sexo, rango_edad, total_muertes, 0, NULL
        FROM {{mortality_counts}}
        UNION ALL SELECT id_estado, anio_analisis, sexo, rango_edad, 0, total_egresos, NULL
        FROM {{discharge_counts}}
        UNION ALL SELECT clave_ent, ano, sexo, rango_edad, 0, 0, poblacion_total
        FROM {{population_by_age_band}}
    ) AS stacked (entidad, anio, sexo, rango_edad, died, discharged, people)
    LEFT JOIN cat_entities ON edo = entidad
    WHERE anio BETWEEN 2015 AND 2024
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN poblacion_total > 0 THEN 100000 * total_muertes / poblacion_total END AS death_rate,
    CASE WHEN poblacion_total > 0 THEN 100000 * total_egresos / poblacion_total END
        AS discharge_rate
FROM strata
