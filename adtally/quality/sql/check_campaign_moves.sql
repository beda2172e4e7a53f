SELECT line_id, setup.campaign_id AS present_campaign_id, facts.campaign_id AS stored_campaign_id,
       count(*) AS day_count, min(report_date) AS first_date, max(report_date) AS last_date,
       sum(spend) AS spend
FROM (SELECT DISTINCT * FROM gold_line) AS facts
JOIN line_setups AS setup USING (line_id)
WHERE facts.campaign_id IS DISTINCT FROM setup.campaign_id
GROUP BY ALL
