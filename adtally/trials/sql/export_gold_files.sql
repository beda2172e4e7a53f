SELECT DISTINCT line_id, facts.report_date, facts.campaign_id, advertiser_id, campaign_name,
       impressions, clicks, spend, conversions, revenue
FROM gold_line AS facts LEFT JOIN line_descriptions USING (line_id)
