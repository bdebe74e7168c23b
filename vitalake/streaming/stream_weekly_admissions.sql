WITH sent_once AS (
    SELECT DISTINCT * REPLACE (NULL::DATE AS snapshot_date, NULL::BIGINT AS line_no) FROM discharges
)
SELECT
    entidad, date_trunc('week', ingre)::DATE AS week_start, count(*) AS admissions,
    count(*) FILTER (motegre = 5) AS died
FROM (WITH discharges AS (SELECT * FROM sent_once) SELECT * FROM {{circulatory_stays}})
GROUP BY ALL
