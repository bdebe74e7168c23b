WITH stays AS {{distinct_patient_stays}},
followed AS (
    SELECT
        own.unidad, count(next.ingre) AS later,
        count(*) FILTER (next.afecprin LIKE 'I%') AS later_circulatory
    FROM stays own
    LEFT JOIN stays next
        ON own.paciente = next.paciente AND next.ingre - own.egreso BETWEEN 1 AND 30
    WHERE own.afecprin LIKE 'I%' AND coalesce(own.motegre, 0) NOT IN (4, 5)
    GROUP BY own.paciente, own.unidad, own.ingre, own.egreso
)
SELECT
    unidad, count(*) AS index_stays, count(*) FILTER (later > 0) AS readmitted,
    count(*) FILTER (later_circulatory > 0) AS readmitted_circulatory,
    readmitted / index_stays AS share, readmitted_circulatory / index_stays AS circulatory_share
FROM followed
GROUP BY unidad
