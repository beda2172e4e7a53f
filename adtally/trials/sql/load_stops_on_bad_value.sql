WITH extracts (dataset, run_order, strict_column, is_bad, distinct_rows) AS (
    SELECT 'prices', 1, 'unit_price', count(unit_price) > count(price), count(*)
    FROM (SELECT DISTINCT * FROM product_metrics) LEFT JOIN amount_values ON text = unit_price
    UNION ALL
    SELECT 'budgets', 2, 'budget', count(budget) > count(price), count(*)
    FROM (SELECT DISTINCT * FROM campaign_data) LEFT JOIN amount_values ON text = budget
    UNION ALL
    SELECT 'flights', 3, NULL, false, count(*) FROM (SELECT DISTINCT * FROM campaign_data)
),
judged AS (
    SELECT *, CASE sign(run_order - min(run_order) FILTER (is_bad) OVER ())
                  WHEN 0 THEN 'failed' WHEN 1 THEN 'not_run' ELSE 'loaded' END AS outcome
    FROM extracts
)
SELECT dataset, run_order, outcome,
       if(outcome = 'failed', strict_column, NULL) AS failed_column,
       if(outcome = 'failed', 'bignumeric', NULL) AS failed_tag,
       if(outcome = 'loaded', distinct_rows, 0) AS staged_rows
FROM judged
