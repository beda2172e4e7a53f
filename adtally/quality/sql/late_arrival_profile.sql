SELECT source, milestone, (arrived::DATE - report_date)::INT AS delay_days, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY source, milestone ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY source, milestone) AS cumulative_share
FROM (
    SELECT source, report_date, unnest(['first', 'final']) AS milestone,
           unnest([min(loaded_at), arg_max(loaded_at, revision)]) AS arrived
    FROM all_deliveries GROUP BY source, record_id, report_date
)
GROUP BY 1, 2, 3
