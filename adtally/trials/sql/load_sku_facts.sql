SELECT * FROM gold_sku UNION SELECT * FROM staged_sku
