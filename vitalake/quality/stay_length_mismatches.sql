SELECT
    source_name, line_no, ingre, egreso, dias_esta, (egreso - ingre)::INTEGER AS nights,
    CASE
        WHEN nights < 0 THEN 'ends_before_start'
        WHEN dias_esta IS NULL THEN 'length_unreadable'
        WHEN dias_esta != nights THEN 'length_differs'
    END AS problem,
    coalesce(
        dias_esta >= 0
        AND dias_esta = coalesce(try_strptime(raw.egreso[:10], '%m/%d/%Y')::DATE, egreso)
            - coalesce(try_strptime(raw.ingre[:10], '%m/%d/%Y')::DATE, ingre),
        false
    ) AS month_first_fits
FROM {{circulatory_stays}}
WHERE problem IS NOT NULL
