SELECT dataset, anio, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM (
    SELECT 'mortality_detail', anio_ocur, 1 FROM {{mortality_detail}}
    UNION ALL SELECT 'mortality_counts', anio_ocur, total_muertes FROM {{mortality_counts}}
    UNION ALL SELECT 'population_totals', ano, pob_total FROM {{population_totals}}
    UNION ALL SELECT 'population_by_age_band', ano, poblacion_total FROM {{population_by_age_band}}
    UNION ALL SELECT 'discharge_detail', anio, 1 FROM {{discharge_detail}}
    UNION ALL SELECT 'discharge_counts', anio_analisis, total_egresos FROM {{discharge_counts}}
) AS written (dataset, anio, amount)
GROUP BY ALL
