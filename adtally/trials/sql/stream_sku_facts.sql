SELECT line_id, report_date, sku, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0) AS sales_amount,
       count(sales_text) - count(sales_amount) AS rejected
FROM current_products GROUP BY 1, 2, 3
