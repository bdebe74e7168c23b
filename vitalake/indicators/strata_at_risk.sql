-- Populated strata of known sex from 2015 on, with their circulatory deaths.
SELECT
    clave_ent AS entidad, ano AS anio, band.sexo, band.rango_edad, poblacion_total AS people,
    coalesce(total_muertes, 0) AS deaths
FROM {{population_by_age_band}} AS band
LEFT JOIN {{mortality_counts}} AS counted
    ON ent_resid = clave_ent AND anio_ocur = ano
    AND counted.sexo = band.sexo AND counted.rango_edad = band.rango_edad
WHERE ano >= 2015 AND band.sexo IN ('HOMBRES', 'MUJERES') AND poblacion_total > 0
