SELECT
    clave_ent, descrip AS nombre_entidades, ano, sexo, rango_edad,
    sum(people)::BIGINT AS poblacion_total
FROM {{municipal_age_bands}}
LEFT JOIN cat_entities ON edo = clave_ent
GROUP BY ALL
