WITH kept_deaths AS {{circulatory_deaths}},
kept_stays AS (SELECT raw.* FROM {{circulatory_stays}}),
used (table_name, column_name, catalogo, raw_code) AS (
    SELECT 'deaths', 'causa_def', 'causas', causa_def FROM kept_deaths
    UNION ALL SELECT 'deaths', 'tipo_defun', 'tipo_def', tipo_defun::VARCHAR FROM kept_deaths
    UNION ALL SELECT 'deaths', 'ent_resid', 'entidades', ent_resid::VARCHAR FROM kept_deaths
    UNION ALL SELECT 'population', 'clave_ent', 'entidades', clave_ent::VARCHAR
        FROM population WHERE clave_ent <= 32
    UNION ALL SELECT 'discharges', 'afecprin', 'causas', afecprin FROM kept_stays
    UNION ALL SELECT 'discharges', 'nacioen', 'sino', nacioen FROM kept_stays
    UNION ALL SELECT 'discharges', 'sexo', 'sexo', sexo FROM kept_stays
    UNION ALL SELECT 'discharges', 'entidad', 'entidades', entidad FROM kept_stays
    UNION ALL SELECT 'discharges', 'motegre', 'mot_egreso', motegre FROM kept_stays
    UNION ALL SELECT 'discharges', 'vez', 'vez', vez FROM kept_stays
    UNION ALL SELECT 'discharges', 'mes_estadistico', 'meses', mes_estadistico FROM kept_stays
)
SELECT table_name, column_name, raw_code, count(*) AS row_count
FROM used
ANTI JOIN {{catalog_entries}} AS entry
    ON entry.catalogo = used.catalogo
    AND entry.code = if(used.catalogo = 'causas', raw_code, READ_INT(raw_code)::VARCHAR)
GROUP BY ALL
