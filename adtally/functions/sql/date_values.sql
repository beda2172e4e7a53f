-- Every date text of the sources that is exactly yyyy-MM-dd and names a real day.
SELECT text, try_cast(text AS DATE) AS day
FROM (
    SELECT exposure_date AS text FROM conversion_metrics
    UNION SELECT flight_start FROM campaign_data
    UNION SELECT flight_end FROM campaign_data
    UNION SELECT activity_date FROM social_enterprise_daily
)
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001' AND day IS NOT NULL
