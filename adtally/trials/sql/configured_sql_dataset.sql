SELECT if(setup.line_id IS NULL, meta.campaign_id, setup.campaign_id) AS campaign_id,
       figures.report_date, count(DISTINCT figures.line_id)::INT AS line_count,
       sum(impressions)::BIGINT AS impressions, sum(spend) AS spend, sum(revenue) AS revenue,
       coalesce(sum(sales), 0) AS product_sales
FROM (
    SELECT line_id, report_date, impressions, spend, revenue, 0 AS sales FROM media_rows
    UNION ALL SELECT line_id, report_date, 0, 0, 0, sales_amount FROM current_products
) AS figures
LEFT JOIN line_setups AS setup ON setup.line_id = figures.line_id
LEFT JOIN line_descriptions AS meta ON meta.line_id = figures.line_id
WHERE figures.report_date < (SELECT end_date FROM derived_windows WHERE dataset = 'line')
  AND figures.report_date < (SELECT end_date FROM derived_windows WHERE dataset = 'sku')
GROUP BY 1, 2
