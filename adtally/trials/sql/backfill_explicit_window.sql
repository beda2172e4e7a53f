WITH batch AS (
    SELECT * FROM age_facts WHERE report_date > '2024-04-06' AND report_date < '2024-04-19'
)
SELECT * FROM gold_age AS gold
WHERE NOT EXISTS (
    SELECT 1 FROM batch
    WHERE batch.line_id = gold.line_id AND batch.report_date = gold.report_date
      AND batch.age_band IS NOT DISTINCT FROM gold.age_band
)
UNION SELECT * FROM batch
