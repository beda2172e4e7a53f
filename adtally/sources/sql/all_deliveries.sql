-- The shared columns of the three delivery logs, every row as delivered.
SELECT 'engagement_metrics' AS source, record_id, revision, report_date, line_id, loaded_at
FROM engagement_metrics
UNION ALL
SELECT 'conversion_metrics', record_id, revision, report_date, line_id, loaded_at
FROM conversion_metrics
UNION ALL
SELECT 'product_metrics', record_id, revision, report_date, line_id, loaded_at
FROM product_metrics
