WITH changed AS (
    SELECT report_date FROM all_deliveries
    WHERE source <> 'product_metrics' AND loaded_at >= '2024-04-28'
      AND report_date <= (SELECT max(report_date) FROM gold_line)
)
SELECT * FROM gold_line ANTI JOIN changed USING (report_date)
UNION SELECT * FROM line_facts SEMI JOIN changed USING (report_date)
