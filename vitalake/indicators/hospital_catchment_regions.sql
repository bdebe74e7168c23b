WITH RECURSIVE links AS (
    SELECT munic, unidad
    FROM discharges
    WHERE unidad IS NOT NULL AND munic IN (SELECT clave FROM population)
    GROUP BY munic, unidad
    QUALIFY count(*) >= 3 AND 4 * count(*) >= sum(count(*)) OVER (PARTITION BY munic)
),
reached (unidad, origin) AS (
    SELECT unidad, unidad FROM links
    UNION
    SELECT onward.unidad, origin
    FROM reached
    JOIN links USING (unidad)
    JOIN links AS onward USING (munic)
    WHERE origin < onward.unidad
),
members AS (
    SELECT 'hospital' AS member_type, unidad AS member, min(origin) AS region_key
    FROM reached GROUP BY ALL
    UNION ALL SELECT 'municipality', munic, min(origin)
    FROM reached JOIN links USING (unidad) GROUP BY ALL
)
SELECT
    *,
    count(*) FILTER (member_type = 'hospital') OVER (PARTITION BY region_key) AS hospital_count,
    count(*) FILTER (member_type != 'hospital') OVER (PARTITION BY region_key) AS municipality_count
FROM members
