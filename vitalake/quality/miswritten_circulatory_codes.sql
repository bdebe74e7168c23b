SELECT table_name, raw_code, upper(trim(raw_code, ' ')) AS code, count(*) AS row_count, nombre
FROM (
    SELECT 'deaths', causa_def FROM {{complete_certificates}}
    UNION ALL
    SELECT 'discharges', afecprin
    FROM {{typed_stays}}
    WHERE entidad BETWEEN 1 AND 32
        AND stated_age IS NOT NULL AND ingre IS NOT NULL AND egreso IS NOT NULL
) AS usable (table_name, raw_code)
LEFT JOIN cat_causes ON clave = upper(trim(raw_code, ' '))
WHERE regexp_matches(raw_code, '^( *i| +I)')
GROUP BY ALL
