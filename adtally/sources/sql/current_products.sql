SELECT product_metrics.* REPLACE (amount AS sales_amount), sales_amount AS sales_text
FROM product_metrics LEFT JOIN amount_values ON text = sales_amount
QUALIFY row_number() OVER (PARTITION BY record_id, report_date ORDER BY revision DESC) = 1
