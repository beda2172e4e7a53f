SELECT dataset, report_date, count(*) AS rows_before, count(*) FILTER (nth = 1) AS rows_after,
       count(*) FILTER (nth > 1) AS rows_removed
FROM (
    SELECT dataset, report_date, row_number() OVER (PARTITION BY facts) AS nth
    FROM all_gold_facts AS facts
    UNION ALL
    SELECT 'meta', report_date, row_number() OVER (PARTITION BY line_id ORDER BY report_date DESC)
    FROM gold_meta
)
GROUP BY ALL
