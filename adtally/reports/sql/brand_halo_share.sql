SELECT advertiser_id, brand, count(DISTINCT sku) AS skus,
       coalesce(sum(sales_amount) FILTER (promoted), 0) AS promoted_sales,
       coalesce(sum(sales_amount) FILTER (NOT promoted), 0) AS halo_sales,
       coalesce(sum(sales_amount) FILTER (promoted IS NULL), 0) AS unflagged_sales,
       halo_sales::DOUBLE / nullif(promoted_sales + halo_sales, 0)::DOUBLE AS halo_share
FROM current_products LEFT JOIN line_setups USING (line_id)
GROUP BY 1, 2
