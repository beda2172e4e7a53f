WITH members AS (
    SELECT facts.campaign_id, meta.* EXCLUDE (campaign_id),
           coalesce(trim(campaign_name, ' '), '') = '' AS is_blank
    FROM (SELECT DISTINCT campaign_id, line_id FROM gold_line) AS facts
    LEFT JOIN line_descriptions AS meta ON meta.line_id = facts.line_id
),
steps AS (
    SELECT campaign_id,
           report_date - lag(report_date) OVER (PARTITION BY campaign_id ORDER BY report_date)
               AS days
    FROM gold_line
)
SELECT * FROM (
    SELECT campaign_id, 'no_meta' AS kind, count(*) FILTER (line_id IS NULL) AS findings
    FROM members GROUP BY 1
    UNION ALL
    SELECT campaign_id, 'missing_attribute', count(line_id) FILTER (
               is_blank OR advertiser_id IS NULL OR budget IS NULL
               OR flight_start IS NULL OR flight_end IS NULL)
    FROM members GROUP BY 1
    UNION ALL
    SELECT campaign_id, 'name_conflict', count(DISTINCT campaign_name) FILTER (NOT is_blank) - 1
    FROM members GROUP BY 1
    UNION ALL
    SELECT campaign_id, 'date_gap', count(*) FILTER (days > 7) FROM steps GROUP BY 1
)
WHERE campaign_id IS NOT NULL AND findings > 0
