WITH weeks AS (
    SELECT campaign_id, fiscal_year, fiscal_week,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend), 0) AS spend,
           coalesce(sum(conversions), 0)::BIGINT AS conversions,
           coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units), 0)::BIGINT AS units
    FROM (SELECT * FROM line_facts UNION ALL BY NAME SELECT * FROM sku_facts)
    LEFT JOIN fiscal_calendar ON calendar_date = report_date
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr,
       1000 * spend::DOUBLE / nullif(impressions, 0) AS cpm,
       spend::DOUBLE / nullif(conversions, 0) AS cpa,
       revenue::DOUBLE / nullif(spend, 0)::DOUBLE AS roas
FROM weeks
