WITH names AS (
    SELECT campaign_id, advertiser_id, campaign_name FROM gold_meta
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY report_date DESC, line_id) = 1
)
SELECT campaign_id, advertiser_id, campaign_name,
       min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS reported_days,
       count(DISTINCT report_date) FILTER (impressions > 0) AS active_days,
       count(DISTINCT line_id) AS line_count, sum(spend) AS spend, sum(revenue) AS revenue
FROM (SELECT DISTINCT * FROM gold_line WHERE campaign_id IS NOT NULL)
LEFT JOIN names USING (campaign_id)
GROUP BY ALL
