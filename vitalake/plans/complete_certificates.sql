-- Residents' certificates of every cause that have all required fields, decoded.
SELECT *, AGE_BAND(edad) AS rango_edad
FROM (
    SELECT
        * EXCLUDE (sexo, edad),
        edad AS age_code,
        CASE sexo WHEN 1 THEN 'HOMBRES' WHEN 2 THEN 'MUJERES' ELSE 'DESCONOCIDO' END AS sexo,
        CASE
            WHEN edad BETWEEN 4000 AND 4120 THEN edad - 4000
            WHEN edad BETWEEN 1000 AND 3999 OR edad <= 120 THEN 0
        END AS edad,
        CASE WHEN anio_ocur BETWEEN 1 AND 9999
            THEN try(make_date(anio_ocur, mes_ocurr, dia_ocurr)) END AS fecha_ocurr,
        CASE WHEN anio_nacim BETWEEN 1 AND 9999
            THEN try(make_date(anio_nacim, mes_nacim, dia_nacim)) END AS fecha_nacim
    FROM deaths AS raw
    WHERE ent_resid <= 32
        AND causa_def IS NOT NULL AND tipo_defun IS NOT NULL
        AND raw.sexo IS NOT NULL AND raw.edad IS NOT NULL
        AND dia_ocurr NOT IN (99, 999, 9999) AND dia_nacim NOT IN (99, 999, 9999)
        AND mes_ocurr NOT IN (99, 999, 9999) AND mes_nacim NOT IN (99, 999, 9999)
        AND anio_ocur NOT IN (99, 999, 9999) AND anio_nacim NOT IN (99, 999, 9999)
)
