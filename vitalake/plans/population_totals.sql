SELECT clave_ent, descrip AS nombre_entidades, ano, sexo, sum(pob_total)::BIGINT AS pob_total
FROM population
LEFT JOIN cat_entities ON edo = clave_ent
WHERE clave_ent <= 32
GROUP BY ALL
