WITH cells (table_name, column_name, raw_value, tag) AS (
    SELECT 'product_metrics', 'sales_amount', sales_amount, 'bignum' FROM product_metrics
    UNION ALL SELECT 'campaign_data', 'budget', budget, 'bignum' FROM campaign_data
    UNION ALL SELECT 'campaign_data', 'flight_start', flight_start, 'date' FROM campaign_data
    UNION ALL SELECT 'campaign_data', 'flight_end', flight_end, 'date' FROM campaign_data
    UNION ALL
    SELECT 'conversion_metrics', 'exposure_date', exposure_date, 'date' FROM conversion_metrics
    UNION ALL
    SELECT 'social_enterprise_daily', 'activity_date', activity_date, 'date'
    FROM social_enterprise_daily
),
judged AS (
    SELECT cells.*, if(tag = 'date', day IS NULL, amount IS NULL) AS is_reject,
           count(*) OVER (PARTITION BY table_name, column_name) AS column_values
    FROM cells
    LEFT JOIN amount_values ON amount_values.text = raw_value
    LEFT JOIN date_values ON date_values.text = raw_value
    WHERE raw_value IS NOT NULL
)
SELECT table_name, column_name, raw_value, tag, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS column_rejects,
       column_values
FROM judged WHERE is_reject
GROUP BY table_name, column_name, raw_value, tag, column_values
