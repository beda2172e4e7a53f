SELECT DISTINCT record_id, revision, amount AS sales_amount,
       product_metrics.sales_amount IS NOT NULL AND amount IS NULL AS nulled
FROM product_metrics LEFT JOIN amount_values ON text = sales_amount
