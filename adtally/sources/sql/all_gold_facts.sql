-- The four curated fact tables as stored.
SELECT 'line' AS dataset, * FROM gold_line
UNION ALL BY NAME SELECT 'age' AS dataset, * FROM gold_age
UNION ALL BY NAME SELECT 'gender' AS dataset, * FROM gold_gender
UNION ALL BY NAME SELECT 'sku' AS dataset, * FROM gold_sku
