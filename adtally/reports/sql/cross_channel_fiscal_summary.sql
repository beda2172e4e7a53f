SELECT *, spend::DOUBLE / nullif(
              sum(spend) OVER (PARTITION BY advertiser_id, fiscal_year, fiscal_month), 0
          )::DOUBLE AS spend_share
FROM (
    SELECT advertiser_id, fiscal_year, fiscal_month, channel,
           sum(impressions)::BIGINT AS impressions, sum(spend) AS spend, sum(revenue) AS revenue
    FROM (
        SELECT 'display' AS channel, * FROM media_rows
        UNION ALL BY NAME SELECT 'social' AS channel, * FROM social_rows WHERE origin = 'network'
    )
    LEFT JOIN fiscal_calendar ON calendar_date = report_date
    GROUP BY ALL
)
