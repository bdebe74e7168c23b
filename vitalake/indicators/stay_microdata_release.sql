WITH in_full AS (
    SELECT *, count(*) OVER (PARTITION BY sexo, rango_edad, anio, entidad, month(egreso)) >= 5 AS at_0
    FROM {{discharge_detail}}
),
by_entity AS (
    SELECT *, count(*) FILTER (NOT at_0) OVER (PARTITION BY sexo, rango_edad, anio, entidad) >= 5 AS at_1
    FROM in_full
),
by_year AS (
    SELECT *, count(*) FILTER (NOT (at_0 OR at_1)) OVER (PARTITION BY sexo, rango_edad, anio) >= 5 AS at_2
    FROM by_entity
),
by_person AS (
    SELECT *, count(*) FILTER (NOT (at_0 OR at_1 OR at_2)) OVER (PARTITION BY sexo, rango_edad) >= 5 AS at_3
    FROM by_year
)
SELECT
    CASE WHEN at_0 THEN 0 WHEN at_1 THEN 1 WHEN at_2 THEN 2 WHEN at_3 THEN 3 ELSE 4 END AS level,
    if(level < 4, sexo, NULL) AS sexo, if(level < 4, rango_edad, NULL) AS rango_edad,
    if(level < 3, anio, NULL) AS anio, if(level < 2, entidad, NULL) AS entidad,
    if(level < 1, month(egreso), NULL)::INTEGER AS mes,
    afecprin[:3] AS category, dias_esta, motivo_egreso
FROM by_person
