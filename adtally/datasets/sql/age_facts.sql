SELECT line_id, report_date, campaign_id, age_band,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend,
       sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue
FROM media_rows GROUP BY ALL
