WITH parts AS (
    SELECT dataset AS breakdown, line_id, report_date,
           sum(COLUMNS('^(impressions|clicks|spend|conversions|revenue)$'))
    FROM (SELECT DISTINCT * FROM all_gold_facts WHERE dataset IN ('age', 'gender'))
    GROUP BY ALL
),
whole AS (
    SELECT DISTINCT unnest(['age', 'gender']) AS breakdown, * FROM gold_line
)
SELECT breakdown, line_id, report_date,
       CASE WHEN parts.spend IS NULL THEN 'only_line' WHEN whole.spend IS NULL THEN 'only_breakdown'
            ELSE 'differs' END AS status,
       (coalesce(parts.impressions, 0) - coalesce(whole.impressions, 0))::BIGINT
           AS impressions_delta,
       coalesce(parts.spend, 0) - coalesce(whole.spend, 0) AS spend_delta
FROM parts FULL JOIN whole USING (breakdown, line_id, report_date)
WHERE (parts.impressions = whole.impressions AND parts.clicks = whole.clicks
       AND parts.spend = whole.spend AND parts.conversions = whole.conversions
       AND parts.revenue = whole.revenue) IS NOT TRUE
