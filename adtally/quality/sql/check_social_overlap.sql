WITH days AS (
    SELECT origin, campaign_id, report_date, sum(spend) AS spend FROM social_rows GROUP BY ALL
)
SELECT campaign_id, count(*) AS shared_days, min(report_date) AS first_date,
       max(report_date) AS last_date, sum(network.spend) AS network_spend,
       sum(enterprise.spend) AS enterprise_spend,
       count(*) FILTER (network.spend <> enterprise.spend) AS differing_days
FROM days AS network JOIN days AS enterprise USING (campaign_id, report_date)
WHERE network.origin = 'network' AND enterprise.origin = 'enterprise'
GROUP BY 1
