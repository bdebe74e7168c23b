SELECT 'entidades' AS catalogo, edo::VARCHAR AS code, descrip AS label FROM cat_entities
UNION ALL SELECT 'causas', clave, nombre FROM cat_causes
UNION ALL SELECT catalogo, cve::VARCHAR, descrip FROM cat_codes
