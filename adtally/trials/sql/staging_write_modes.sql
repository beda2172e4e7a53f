SELECT write_mode, report_date, count(*) AS row_count, count(DISTINCT record_id) AS records,
       coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend
FROM current_engagement
JOIN (VALUES
    ('append', DATE '2024-03-31', DATE '2024-05-21'),
    ('append', DATE '2024-05-10', DATE '2024-07-01'),
    ('overwrite', DATE '2024-05-10', DATE '2024-07-01')
) AS remaining (write_mode, start_date, end_date)
    ON report_date > start_date AND report_date < end_date
GROUP BY ALL
