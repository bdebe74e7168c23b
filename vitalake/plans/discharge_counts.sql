SELECT
    entidad AS id_estado, nombre_entidad AS estado, anio AS anio_analisis, sexo, rango_edad,
    count(*) AS total_egresos
FROM {{discharge_detail}}
GROUP BY ALL
