WITH records AS (
    SELECT
        'deaths' AS dataset, ent_resid AS entidad, nombre_entidades_residencia AS nombre_entidad,
        anio_ocur AS anio, sexo, coalesce(rango_edad, '?') AS band
    FROM {{labelled_deaths}}
    WHERE anio_ocur BETWEEN 2015 AND 2024
    UNION ALL SELECT 'discharges', entidad, nombre_entidad, anio, sexo, coalesce(rango_edad, '?')
    FROM {{discharge_detail}}
)
SELECT *, list_sum(list_value(*COLUMNS('^age_')))::BIGINT AS total
FROM records PIVOT (
    count(*) FOR band IN (
        '0-4' AS age_0_4, '5-9' AS age_5_9, '10-14' AS age_10_14, '15-19' AS age_15_19,
        '20-24' AS age_20_24, '25-29' AS age_25_29, '30-34' AS age_30_34, '35-39' AS age_35_39,
        '40-44' AS age_40_44, '45-49' AS age_45_49, '50-54' AS age_50_54, '55-59' AS age_55_59,
        '60-64' AS age_60_64, '65-69' AS age_65_69, '70-74' AS age_70_74, '75-79' AS age_75_79,
        '80-84' AS age_80_84, '85+' AS age_85_up, '?' AS age_unknown
    )
)
