WITH days AS (
    SELECT DATE '2024-04-09' + n::INT AS day,
           (SELECT sum(revenue) FROM gold_line WHERE report_date = day) AS line_revenue,
           (SELECT sum(sales_amount) FROM gold_sku WHERE report_date = day) AS sku_sales
    FROM range(12) AS offsets (n)
)
SELECT day AS report_date, line_revenue, sku_sales, line_revenue - sku_sales AS delta,
       CASE WHEN line_revenue IS NULL AND sku_sales IS NULL THEN 'no_data'
            WHEN sku_sales IS NULL THEN 'only_line' WHEN line_revenue IS NULL THEN 'only_sku'
            WHEN delta = 0 THEN 'ok' ELSE 'differs' END AS status
FROM days
