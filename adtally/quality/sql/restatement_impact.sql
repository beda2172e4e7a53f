WITH first_rows AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (PARTITION BY record_id, report_date ORDER BY revision) = 1
)
SELECT campaign_id, report_date, count(*) AS records,
       count(*) FILTER (latest.revision <> first_rows.revision) AS restated,
       coalesce(sum(first_rows.spend), 0)::DECIMAL(38, 9) AS first_spend,
       coalesce(sum(latest.spend), 0)::DECIMAL(38, 9) AS current_spend,
       current_spend - first_spend AS spend_change
FROM current_engagement AS latest
JOIN first_rows USING (record_id, report_date)
LEFT JOIN line_setups ON line_setups.line_id = latest.line_id
GROUP BY 1, 2 HAVING restated > 0
