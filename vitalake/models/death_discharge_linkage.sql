WITH certificates AS (SELECT *, row_number() OVER () AS serial FROM {{complete_certificates}}),
matches AS (
    SELECT
        source_name, line_no, afecprin, serial, causa_def AS cause,
        count(*) OVER (PARTITION BY serial) AS claims
    FROM {{circulatory_stays}} AS stay
    LEFT JOIN certificates
        ON ent_resid = entidad AND mun_resid = munic AND fecha_ocurr = egreso
        AND certificates.sexo = stay.sexo AND certificates.edad = stay.edad
    WHERE motegre = 5
)
SELECT
    source_name, line_no, afecprin, count(serial) AS candidates,
    CASE
        WHEN candidates = 0 THEN 'unlinked'
        WHEN candidates = 1 AND max(claims) = 1 THEN 'linked'
        ELSE 'ambiguous'
    END AS status,
    CASE WHEN status = 'linked' THEN max(cause) END AS causa_def,
    left(causa_def, 3) = left(afecprin, 3) AS same_category
FROM matches
GROUP BY source_name, line_no, afecprin
