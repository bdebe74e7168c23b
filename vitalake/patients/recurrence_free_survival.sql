WITH care AS {{care_episodes}},
entries AS (
    FROM care WHERE afecprin IS NOT NULL
    QUALIFY episode_no = min(episode_no) OVER (PARTITION BY paciente)
),
patients AS (
    SELECT
        grupo, count(next.paciente) > 0 AS has_event,
        coalesce(min(next.start_date), (SELECT max(end_date) FROM care)) - entries.end_date AS days
    FROM entries
    LEFT JOIN cat_causes ON clave = entries.afecprin
    LEFT JOIN (FROM care WHERE afecprin IS NOT NULL OR died) next
        ON next.paciente = entries.paciente AND next.episode_no > entries.episode_no
    WHERE NOT entries.died
    GROUP BY entries.paciente, entries.end_date, grupo
),
times AS (
    SELECT grupo, days::INTEGER AS days, at_risk, count(*) AS events
    FROM (SELECT *, count(*) OVER (PARTITION BY grupo ORDER BY days DESC) AS at_risk FROM patients)
    WHERE has_event
    GROUP BY ALL
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY grupo ORDER BY days) AS survival
FROM times
