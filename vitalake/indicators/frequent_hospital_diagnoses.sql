SELECT
    unidad, afecprin, count(*) AS estimated_stays, (sum(count(*)) OVER ())::BIGINT AS total_stays
FROM discharges
WHERE unidad IS NOT NULL AND afecprin IS NOT NULL
GROUP BY unidad, afecprin
QUALIFY estimated_stays * 2000 >= total_stays
