SELECT
    death.*, entity.descrip AS nombre_entidades_residencia, cause.nombre AS descripcion_causa,
    kind.descrip AS descripcion_tipo_def
FROM {{circulatory_deaths}} AS death
LEFT JOIN cat_entities AS entity ON entity.edo = ent_resid
LEFT JOIN cat_causes AS cause ON cause.clave = causa_def
LEFT JOIN cat_codes AS kind ON kind.catalogo = 'tipo_def' AND kind.cve = tipo_defun
