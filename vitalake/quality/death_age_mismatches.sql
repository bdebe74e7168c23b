SELECT
    ent_resid, anio_ocur, fecha_ocurr, fecha_nacim, sexo, causa_def, edad,
    CASE WHEN fecha_nacim <= fecha_ocurr THEN
        anio_ocur - anio_nacim - ([mes_ocurr, dia_ocurr] < [mes_nacim, dia_nacim])::INTEGER
    END AS age_from_dates,
    CASE
        WHEN fecha_ocurr IS NULL OR fecha_nacim IS NULL THEN 'impossible_date'
        WHEN fecha_nacim > fecha_ocurr THEN 'born_after_death'
        WHEN edad IS NULL THEN 'age_unknown'
        WHEN edad != age_from_dates THEN 'age_differs'
    END AS problem
FROM {{circulatory_deaths}}
WHERE problem IS NOT NULL
