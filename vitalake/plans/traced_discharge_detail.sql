-- The per-person table with the source and line of each row.
SELECT
    source_name, line_no, id, entidad, entity.descrip AS nombre_entidad, anio,
    reported.descrip AS mes_egreso, ingre, egreso, dias_esta, edad, rango_edad, sexo,
    born.descrip AS nacio_en_hospital, reason.descrip AS motivo_egreso,
    visit.descrip AS vez_egreso, afecprin, cause.nombre AS descripcion_causa
FROM {{circulatory_stays}}
LEFT JOIN cat_entities AS entity ON entity.edo = entidad
LEFT JOIN cat_causes AS cause ON cause.clave = afecprin
LEFT JOIN cat_codes AS reported ON reported.catalogo = 'meses' AND reported.cve = mes_estadistico
LEFT JOIN cat_codes AS born ON born.catalogo = 'sino' AND born.cve = nacioen
LEFT JOIN cat_codes AS reason ON reason.catalogo = 'mot_egreso' AND reason.cve = motegre
LEFT JOIN cat_codes AS visit ON visit.catalogo = 'vez' AND visit.cve = vez
