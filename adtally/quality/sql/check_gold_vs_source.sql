WITH sides AS (
    SELECT 'gold' AS side, * FROM all_gold_facts
    UNION ALL BY NAME
    SELECT 'source' AS side, unnest(['line', 'age', 'gender']) AS dataset, * FROM media_rows
    UNION ALL BY NAME
    SELECT 'source' AS side, 'sku' AS dataset, * FROM sku_facts
),
days AS (
    SELECT side, dataset, report_date, count(DISTINCT line_id)::DECIMAL(38, 9) AS lines,
           sum(COLUMNS('^(impressions|clicks|spend|conversions|revenue|units|sales_amount)$'))
               ::DECIMAL(38, 9)
    FROM sides GROUP BY ALL
),
paired AS (
    SELECT dataset, report_date, metric, max(figure) FILTER (side = 'source') AS source_value,
           max(figure) FILTER (side = 'gold') AS gold_value
    FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (side, dataset, report_date))
          INTO NAME metric VALUE figure)
    GROUP BY ALL
)
SELECT *, gold_value - source_value AS delta,
       CASE WHEN source_value IS NULL THEN 'only_gold' WHEN gold_value IS NULL THEN 'only_source'
            WHEN delta = 0 THEN 'ok' ELSE 'differs' END AS status
FROM paired
