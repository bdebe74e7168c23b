-- Every hospital record with its values read, its raw row, and whether cleaning keeps it.
SELECT
    *, year(egreso)::INTEGER AS anio, AGE_BAND(edad) AS rango_edad,
    coalesce(
        starts_with(afecprin, 'I') AND entidad BETWEEN 1 AND 32
        AND stated_age IS NOT NULL AND ingre IS NOT NULL AND egreso IS NOT NULL,
        false
    ) AS is_kept
FROM (
    SELECT
        raw, raw.source_name, raw.snapshot_date, raw.line_no, raw.unidad, raw.munic, raw.afecprin,
        READ_DATE(raw.egreso) AS egreso, READ_DATE(raw.ingre) AS ingre,
        READ_INT(raw.id) AS id, READ_INT(raw.dias_esta) AS dias_esta,
        READ_INT(raw.entidad) AS entidad, READ_INT(raw.nacioen) AS nacioen,
        READ_INT(raw.motegre) AS motegre, READ_INT(raw.vez) AS vez,
        READ_INT(raw.mes_estadistico) AS mes_estadistico, READ_INT(raw.edad) AS stated_age,
        CASE WHEN READ_INT(raw.cveedad) = 3 THEN stated_age ELSE 0 END AS edad,
        CASE sex.descrip
            WHEN 'HOMBRE' THEN 'HOMBRES' WHEN 'MUJER' THEN 'MUJERES' ELSE 'DESCONOCIDO'
        END AS sexo
    FROM discharges AS raw
    LEFT JOIN cat_codes AS sex ON sex.catalogo = 'sexo' AND sex.cve = READ_INT(raw.sexo)
)
