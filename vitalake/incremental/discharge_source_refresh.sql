WITH actions AS (
    SELECT
        source_name, offered,
        CASE WHEN held IS NULL THEN 'added' WHEN offered > held THEN 'replaced' ELSE 'kept' END
            AS action
    FROM (SELECT source_name, max(snapshot_date) AS held FROM discharges GROUP BY ALL)
    FULL JOIN (SELECT source_name, max(snapshot_date) AS offered FROM discharge_reloads GROUP BY ALL)
        USING (source_name)
),
in_force AS (
    SELECT * FROM discharges JOIN actions USING (source_name) WHERE action = 'kept'
    UNION ALL BY NAME
    SELECT * FROM discharge_reloads JOIN actions USING (source_name)
    WHERE action != 'kept' AND snapshot_date = offered
)
SELECT
    source_name, snapshot_date, action, entidad, anio, sexo, rango_edad, count(*) AS total_egresos
FROM (WITH discharges AS (SELECT * FROM in_force) SELECT * FROM {{circulatory_stays}})
JOIN actions USING (source_name)
GROUP BY ALL
