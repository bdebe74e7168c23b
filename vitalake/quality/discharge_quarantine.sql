SELECT
    source_name, line_no,
    CASE
        WHEN typed.afecprin IS NULL THEN 'diagnosis_missing'
        WHEN typed.egreso IS NULL THEN 'egreso_unreadable'
        WHEN typed.ingre IS NULL THEN 'ingre_unreadable'
        WHEN typed.stated_age IS NULL THEN 'edad_unreadable'
        WHEN typed.entidad IS NULL THEN 'entidad_unreadable'
        ELSE 'entity_out_of_range'
    END AS reason,
    raw.id, raw.egreso, raw.ingre, raw.edad, raw.entidad, raw.afecprin
FROM {{typed_stays}} AS typed
WHERE NOT is_kept AND coalesce(starts_with(typed.afecprin, 'I'), true)
