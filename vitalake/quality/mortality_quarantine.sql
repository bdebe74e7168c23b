SELECT
    CASE
        WHEN causa_def IS NULL THEN 'cause_missing'
        WHEN [coalesce(dia_ocurr, 99), coalesce(mes_ocurr, 99), coalesce(anio_ocur, 99)]
            && [99, 999, 9999] THEN 'death_date_unknown'
        WHEN [coalesce(dia_nacim, 99), coalesce(mes_nacim, 99), coalesce(anio_nacim, 99)]
            && [99, 999, 9999] THEN 'birth_date_unknown'
        WHEN ent_resid IS NULL OR sexo IS NULL OR edad IS NULL OR tipo_defun IS NULL
            THEN 'field_missing'
        WHEN ent_resid > 32 THEN 'entity_out_of_range'
    END AS reason,
    ent_resid, causa_def, sexo, edad, dia_ocurr, mes_ocurr, anio_ocur, dia_nacim, mes_nacim,
    anio_nacim, tipo_defun
FROM deaths
WHERE coalesce(starts_with(causa_def, 'I'), true) AND reason IS NOT NULL
