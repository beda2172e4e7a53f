-- Each dataset's exclusive bounds when no date is given.
WITH reached AS (
    SELECT (SELECT max(report_date) FROM engagement_metrics) AS engagement,
           (SELECT max(report_date) FROM conversion_metrics) AS purchases
),
starts AS (
    SELECT 'line' AS dataset, max(report_date) AS start_date FROM gold_line
    UNION ALL SELECT 'age', max(report_date) FROM gold_age
    UNION ALL SELECT 'gender', max(report_date) FROM gold_gender
    UNION ALL SELECT 'sku', max(report_date) FROM gold_sku
    UNION ALL SELECT 'meta', max(report_date) FROM gold_meta
    UNION ALL SELECT unnest(['history', 'discrepancy']), NULL
)
SELECT dataset, start_date, coalesce(start_date, DATE '-infinity') AS lower_bound,
       1 + CASE dataset
           WHEN 'sku' THEN (SELECT max(report_date) FROM product_metrics)
           ELSE (SELECT least(engagement, purchases) FROM reached
                 WHERE engagement IS NOT NULL AND purchases IS NOT NULL)
       END AS end_date
FROM starts
