WITH cells AS (
    SELECT
        READ_INT(field['clave_ent']) AS clave_ent, READ_INT(field['ano']) AS ano,
        field['sexo'] AS sexo, AGE_BAND(age) AS rango_edad,
        field[CASE
            WHEN age = 85 THEN 'pob_85_mm'
            WHEN age IN (10, 15) THEN printf('pob_%03d_%03d', age, age + 4)
            ELSE printf('pob_%02d_%02d', age, age + 4)
        END] AS people
    FROM (SELECT *, unnest(range(0, 90, 5)) AS age FROM {{bronze_records}})
    WHERE kind = 'population' AND is_newest
)
SELECT
    clave_ent, descrip AS nombre_entidades, ano, sexo, rango_edad,
    sum(try_cast(trim(people) AS BIGINT))
        FILTER (regexp_full_match(people, ' *[+-]?[0-9]+ *'))::BIGINT AS poblacion_total
FROM cells
LEFT JOIN cat_entities ON edo = clave_ent
WHERE clave_ent <= 32
GROUP BY ALL
