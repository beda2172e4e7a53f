SELECT unnest(['line', 'age', 'gender']) AS dataset, report_date, sum(spend) AS source_amount
FROM media_rows GROUP BY report_date
UNION ALL
SELECT 'sku', report_date, coalesce(sum(sales_amount), 0) FROM current_products GROUP BY 2
