SELECT DISTINCT record_id, revision, day AS exposure_date,
       conversion_metrics.exposure_date IS NOT NULL AND day IS NULL AS nulled
FROM conversion_metrics LEFT JOIN date_values ON text = exposure_date
