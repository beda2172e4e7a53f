SELECT DISTINCT record_id, revision, price AS unit_price,
       product_metrics.unit_price IS NOT NULL AND price IS NULL AS rejected
FROM product_metrics LEFT JOIN amount_values ON text = unit_price
