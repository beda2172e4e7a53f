WITH closes AS (
    SELECT fiscal_month AS close_month, max(calendar_date) + 2 AS last_seen
    FROM fiscal_calendar WHERE fiscal_year = 2024 AND fiscal_month BETWEEN 2 AND 4 GROUP BY 1
),
owners AS (
    SELECT close_month, line_id, advertiser_id
    FROM campaign_data JOIN closes ON updated_at::DATE <= last_seen
    QUALIFY row_number() OVER (PARTITION BY close_month, line_id ORDER BY updated_at DESC) = 1
),
seen AS (
    SELECT close_month, line_id, report_date, spend
    FROM engagement_metrics JOIN closes ON loaded_at::DATE <= last_seen
    QUALIFY row_number() OVER (
        PARTITION BY close_month, record_id, report_date ORDER BY revision DESC) = 1
),
known AS (
    SELECT close_month, fiscal_month AS spend_month, advertiser_id, sum(spend) AS spend
    FROM seen LEFT JOIN owners USING (close_month, line_id)
    JOIN fiscal_calendar ON calendar_date = report_date
    WHERE fiscal_year = 2024 AND fiscal_month BETWEEN 2 AND close_month GROUP BY ALL
),
accounts AS (
    SELECT closes.close_month, spend_month, advertiser_id,
           coalesce(sum(spend) FILTER (known.close_month = closes.close_month), 0)::DECIMAL(38, 9)
               AS known_spend
    FROM known JOIN closes ON closes.close_month >= known.close_month GROUP BY 1, 2, 3
)
SELECT close_month, spend_month, advertiser_id,
       if(close_month = spend_month, 'charge', 'adjustment') AS entry, known_spend,
       known_spend - lag(known_spend, 1, 0) OVER (
           PARTITION BY spend_month, advertiser_id ORDER BY close_month) AS amount
FROM accounts QUALIFY amount <> 0
