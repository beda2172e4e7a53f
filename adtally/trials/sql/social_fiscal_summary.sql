SELECT origin, fiscal_year, fiscal_quarter, fiscal_month, fiscal_week, objective,
       count(DISTINCT campaign_id) AS campaigns, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(revenue) AS revenue
FROM social_rows LEFT JOIN fiscal_calendar ON calendar_date = report_date
GROUP BY ALL
