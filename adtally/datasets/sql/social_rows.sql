-- Both social feeds in one shape, copies once and nulls as 0.
SELECT origin, campaign_id, advertiser_id, report_date,
       coalesce(nullif(lower(trim(objective, ' ')), ''), 'unknown') AS objective,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(spend, 0)::DECIMAL(38, 9) AS spend, coalesce(revenue, 0)::DECIMAL(38, 9) AS revenue
FROM (
    SELECT DISTINCT 'network' AS origin, * FROM social_network_daily
    UNION ALL BY NAME
    SELECT 'enterprise' AS origin, campaign_id, day AS report_date, objective,
           paid_impressions AS impressions, paid_clicks AS clicks,
           spend_micros * 0.000001 AS spend, revenue_micros * 0.000001 AS revenue
    FROM (SELECT DISTINCT * FROM social_enterprise_daily)
    LEFT JOIN date_values ON text = activity_date
)
