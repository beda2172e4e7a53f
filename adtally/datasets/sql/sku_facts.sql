SELECT line_id, report_date, campaign_id, sku, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0) AS sales_amount
FROM current_products LEFT JOIN line_setups USING (line_id)
GROUP BY ALL
