WITH converted AS (
    SELECT typed_bookings.*,
           CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS bid,
           try_cast(trunc(frequency_cap) AS BIGINT) AS cap,
           CASE WHEN created_at >= '0001' AND regexp_full_match(
                    created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(created_at AS TIMESTAMP) END AS created
    FROM typed_bookings LEFT JOIN amount_values ON text = bid_price
)
SELECT DISTINCT line_id, updated_at, campaign_id::VARCHAR AS campaign_id, status, budget,
       flight_start, bid AS bid_price, cap AS frequency_cap, auto_renew <> 0 AS auto_renew,
       created AS created_at,
       CASE WHEN converted.bid_price IS NOT NULL AND bid IS NULL THEN 'bid_price'
            WHEN converted.frequency_cap IS NOT NULL AND cap IS NULL THEN 'frequency_cap'
            WHEN converted.created_at IS NOT NULL AND created IS NULL THEN 'created_at'
       END AS failed_column
FROM converted
