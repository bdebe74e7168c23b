SELECT paciente, unidad, ingre, egreso, afecprin, motegre
FROM (
    SELECT * REPLACE (
        READ_DATE(ingre) AS ingre, READ_DATE(egreso) AS egreso, READ_INT(motegre) AS motegre
    )
    FROM patient_stays
)
WHERE paciente IS NOT NULL AND unidad IS NOT NULL AND ingre > DATE '1900-01-01' AND ingre <= egreso
QUALIFY row_number() OVER (
    PARTITION BY paciente, unidad, ingre, egreso ORDER BY source_name DESC, line_no DESC
) = 1
