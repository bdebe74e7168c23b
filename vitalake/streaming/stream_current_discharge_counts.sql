WITH current_records AS (
    SELECT * REPLACE (id::VARCHAR AS id), NULL::BIGINT AS line_no FROM {{discharge_upsert}}
)
SELECT entidad, anio, sexo, rango_edad, count(*) AS total_egresos
FROM (WITH discharges AS (SELECT * FROM current_records) SELECT * FROM {{circulatory_stays}})
GROUP BY ALL
