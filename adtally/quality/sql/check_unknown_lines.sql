SELECT source, line_id, if(booked_at IS NULL, 'unknown_line', 'before_setup') AS problem,
       count(*) AS row_count, min(report_date) AS first_date, max(report_date) AS last_date
FROM (
    SELECT * FROM all_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY source, record_id, report_date ORDER BY revision DESC) = 1
)
LEFT JOIN (SELECT line_id, min(updated_at) AS booked_at FROM campaign_data GROUP BY 1)
    USING (line_id)
WHERE booked_at IS NULL OR report_date < booked_at::DATE
GROUP BY ALL
