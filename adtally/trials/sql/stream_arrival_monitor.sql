SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS delivered,
       count(*) FILTER (nth > 1) AS copies,
       count(*) FILTER (nth = 1 AND revision > 1) AS revised,
       count(*) FILTER (nth = 1 AND is_late) AS late,
       coalesce(sum(spend) FILTER (nth = 1 AND is_late), 0)::DECIMAL(38, 9) AS late_spend,
       min(report_date) AS oldest_date
FROM (
    SELECT *, loaded_at::DATE > report_date + 1 AS is_late,
           row_number() OVER (PARTITION BY record_id, revision) AS nth
    FROM engagement_metrics
)
GROUP BY 1
