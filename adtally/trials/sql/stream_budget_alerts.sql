SELECT line_id, threshold_pct, report_date AS reached_on, spend_to_date, budget
FROM (
    SELECT line_id, report_date, unnest([50, 90, 100]) AS threshold_pct,
           sum(coalesce(spend, 0)::DECIMAL(38, 9)) OVER (PARTITION BY line_id ORDER BY report_date)
               AS spend_to_date
    FROM current_engagement
)
JOIN line_setups USING (line_id)
WHERE budget > 0 AND 100 * spend_to_date >= threshold_pct * budget
QUALIFY row_number() OVER (PARTITION BY line_id, threshold_pct ORDER BY report_date) = 1
