WITH reloaded AS (
    SELECT line_facts.* FROM line_facts
    JOIN derived_windows
        ON dataset = 'line' AND report_date >= '2024-04-01' AND report_date < end_date
),
facts AS (
    SELECT 'before' AS state, * FROM gold_line
    UNION SELECT 'after', * FROM gold_line ANTI JOIN reloaded USING (line_id, report_date)
    UNION SELECT 'after', * FROM reloaded
),
meta AS (
    SELECT 'before' AS state, * FROM gold_meta
    UNION SELECT 'after', * FROM gold_meta ANTI JOIN reloaded USING (line_id)
    UNION SELECT 'after', line_id, report_date, campaign_id, advertiser_id, campaign_name, budget,
                 flight_start, flight_end
    FROM (SELECT line_id, max(report_date) AS report_date FROM reloaded GROUP BY 1)
    LEFT JOIN line_setups USING (line_id)
),
names AS (
    SELECT state, campaign_id, advertiser_id, campaign_name FROM meta
    QUALIFY row_number() OVER (
        PARTITION BY state, campaign_id ORDER BY report_date DESC, line_id) = 1
),
members AS (
    SELECT *, coalesce(trim(campaign_name, ' '), '') = '' AS is_blank
    FROM (SELECT DISTINCT state, campaign_id, line_id FROM facts)
    LEFT JOIN (
        SELECT * EXCLUDE (campaign_id) FROM meta
        QUALIFY row_number() OVER (PARTITION BY state, line_id ORDER BY report_date DESC) = 1
    ) USING (state, line_id)
),
steps AS (
    SELECT state, campaign_id, report_date - lag(report_date) OVER (
               PARTITION BY state, campaign_id ORDER BY report_date) AS days
    FROM facts
),
items AS (
    SELECT state, campaign_id, 'history' AS item, count(DISTINCT line_id) AS n, sum(spend) AS spend,
           [advertiser_id::TEXT, campaign_name, min(report_date)::TEXT, max(report_date)::TEXT,
            count(DISTINCT report_date)::TEXT, sum(revenue)::TEXT,
            (count(DISTINCT report_date) FILTER (impressions > 0))::TEXT] AS rest
    FROM facts LEFT JOIN names USING (state, campaign_id)
    GROUP BY state, campaign_id, advertiser_id, campaign_name
    UNION ALL
    SELECT state, campaign_id, 'no_meta', count(*) FILTER (report_date IS NULL), NULL, NULL
    FROM members GROUP BY 1, 2
    UNION ALL
    SELECT state, campaign_id, 'missing_attribute', count(report_date) FILTER (
               is_blank OR advertiser_id IS NULL OR budget IS NULL
               OR flight_start IS NULL OR flight_end IS NULL), NULL, NULL
    FROM members GROUP BY 1, 2
    UNION ALL
    SELECT state, campaign_id, 'name_conflict',
           count(DISTINCT campaign_name) FILTER (NOT is_blank) - 1, NULL, NULL
    FROM members GROUP BY 1, 2
    UNION ALL
    SELECT state, campaign_id, 'date_gap', count(*) FILTER (days > 7), NULL, NULL
    FROM steps GROUP BY 1, 2
)
SELECT campaign_id, item,
       CASE WHEN b.n IS NULL THEN 'inserted'
            WHEN a.n IS NULL THEN 'removed'
            WHEN (b.n, b.spend, b.rest) IS DISTINCT FROM (a.n, a.spend, a.rest) THEN 'updated'
            ELSE 'unchanged' END AS change,
       b.n AS count_before, a.n AS count_after, b.spend AS spend_before, a.spend AS spend_after
FROM (SELECT * FROM items WHERE state = 'before' AND n > 0) AS b
FULL JOIN (SELECT * FROM items WHERE state = 'after' AND n > 0) AS a USING (campaign_id, item)
WHERE campaign_id IS NOT NULL
