-- Current engagement and conversion rows with clean genders, nulls as 0 and the line's owners.
SELECT line_id, report_date, campaign_id, advertiser_id, age_band,
       coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS gender,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(spend, 0)::DECIMAL(38, 9) AS spend,
       coalesce(conversions, 0) AS conversions, coalesce(revenue, 0)::DECIMAL(38, 9) AS revenue
FROM (SELECT * FROM current_engagement UNION ALL BY NAME SELECT * FROM current_conversions)
LEFT JOIN line_setups USING (line_id)
