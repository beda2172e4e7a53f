WITH gold AS (
    SELECT dataset, report_date, count(*) AS gold_rows, sum(spend) AS gold_amount
    FROM (
        SELECT 'line' AS dataset, report_date, spend FROM load_line_facts
        UNION ALL SELECT 'age', report_date, spend FROM load_age_facts
        UNION ALL SELECT 'gender', report_date, spend FROM load_gender_facts
        UNION ALL SELECT 'sku', report_date, sales_amount FROM load_sku_facts
    )
    GROUP BY ALL
)
SELECT dataset, report_date, coalesce(gold_rows, 0) AS gold_rows, gold_amount, source_amount,
       CASE WHEN source_amount IS NULL THEN 'only_gold' WHEN gold_amount IS NULL THEN 'only_source'
            WHEN gold_amount = source_amount THEN 'ok' ELSE 'differs' END AS status
FROM gold FULL JOIN daily_source_amounts USING (dataset, report_date)
