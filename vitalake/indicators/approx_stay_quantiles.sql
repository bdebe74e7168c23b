SELECT
    unidad, count(*) AS stays,
    list_sort(list(dias_esta))[(50 * count(*) + 99) // 100] AS p50_days,
    list_sort(list(dias_esta))[(90 * count(*) + 99) // 100] AS p90_days,
    list_sort(list(dias_esta))[(99 * count(*) + 99) // 100] AS p99_days
FROM {{circulatory_stays}}
WHERE unidad IS NOT NULL AND dias_esta >= 0
GROUP BY ROLLUP (unidad)
HAVING count(*) > 0
