-- The records of the first load and of all reloads, with their id read and their content packed.
SELECT
    source_name, snapshot_date, first_load, line_no, READ_INT(record.id) AS id,
    struct_pack(
        unidad, egreso, ingre, dias_esta, cveedad, edad, nacioen, sexo, entidad, munic, motegre,
        afecprin, vez, mes_estadistico, observaciones
    ) AS content
FROM (
    SELECT *, true AS first_load FROM discharges
    UNION ALL BY NAME SELECT *, false AS first_load FROM discharge_reloads
) AS record
