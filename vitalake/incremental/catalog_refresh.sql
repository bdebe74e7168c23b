WITH edition AS (SELECT * FROM {{catalog_load}} WHERE accepted AND status = 'ok')
SELECT
    catalogo, code, in_use.label AS old_label,
    if(edition.code IS NULL, in_use.label, edition.label) AS label,
    CASE
        WHEN catalogo NOT IN (SELECT fresh.catalogo FROM edition AS fresh) THEN 'not_refreshed'
        WHEN edition.code IS NULL THEN 'withdrawn'
        WHEN in_use.code IS NULL THEN 'added'
        WHEN in_use.label IS DISTINCT FROM edition.label THEN 'relabelled'
        ELSE 'unchanged'
    END AS action
FROM {{catalog_entries}} AS in_use
FULL JOIN edition USING (catalogo, code)
