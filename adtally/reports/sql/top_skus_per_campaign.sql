SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY sales_amount DESC, sku))::INT
           AS sales_rank,
       sku, product_name, units, sales_amount
FROM (
    SELECT campaign_id, sku,
           last(product_name ORDER BY report_date, record_id) FILTER (product_name IS NOT NULL)
               AS product_name,
           coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0) AS sales_amount
    FROM current_products JOIN line_setups USING (line_id)
    WHERE campaign_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
