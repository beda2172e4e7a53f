WITH versions AS (
    SELECT DISTINCT line_id, updated_at, campaign_id,
           coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status
    FROM campaign_data
)
SELECT campaign_id, coalesce(status, 'no_setup') AS status,
       count(DISTINCT (delivery.line_id, report_date)) AS line_days,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend
FROM current_engagement AS delivery
ASOF LEFT JOIN versions
    ON versions.line_id = delivery.line_id AND (report_date + 1)::TIMESTAMP > updated_at
GROUP BY 1, 2
