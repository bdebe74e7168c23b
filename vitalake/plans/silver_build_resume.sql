SELECT
    dataset, written_in_run,
    coalesce(sum(row_count), 0)::BIGINT AS row_count, sum(total)::BIGINT AS total
FROM (
    VALUES
        ('mortality_detail', 1), ('mortality_counts', 1),
        ('population_totals', 2), ('population_by_age_band', 2),
        ('discharge_detail', 2), ('discharge_counts', 2)
) AS runs (dataset, written_in_run)
LEFT JOIN {{silver_build}} USING (dataset)
GROUP BY ALL
