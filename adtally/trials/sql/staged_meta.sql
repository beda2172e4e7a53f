SELECT line_id, report_date, campaign_id, advertiser_id, campaign_name, budget, flight_start,
       flight_end
FROM (
    SELECT line_id, max(report_date) AS report_date FROM media_rows
    JOIN derived_windows
        ON dataset = 'meta' AND report_date > lower_bound AND report_date < end_date
    GROUP BY ALL
)
LEFT JOIN line_setups USING (line_id)
