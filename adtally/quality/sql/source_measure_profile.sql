WITH cells (source, report_date, record_id, measure, figure) AS (
    SELECT 'engagement_metrics', report_date, record_id, unnest(['impressions', 'clicks', 'spend']),
           unnest([impressions, clicks, spend::DECIMAL(38, 9)])
    FROM engagement_metrics
    UNION ALL
    SELECT 'conversion_metrics', report_date, record_id, unnest(['conversions', 'revenue']),
           unnest([conversions, revenue::DECIMAL(38, 9)])
    FROM conversion_metrics
    UNION ALL
    SELECT 'product_metrics', report_date, record_id, 'units', units FROM product_metrics
)
SELECT source, report_date, measure, count(*) AS row_count, count(DISTINCT record_id) AS records,
       count(*) - count(figure) AS null_count, count(*) FILTER (figure = 0) AS zero_count,
       count(*) FILTER (figure < 0) AS negative_count,
       min(figure) AS min_value, max(figure) AS max_value
FROM cells GROUP BY ALL
