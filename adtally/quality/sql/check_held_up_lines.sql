SELECT source, report_date, max(came_on - due_date)::INT AS max_days_late, count(*) AS line_count,
       count(*) FILTER (came_on > due_date) AS late_lines, late_lines / line_count AS late_share,
       CASE WHEN late_share = 1 THEN 'silent' WHEN late_share > 0.1 THEN 'held_up' ELSE 'ok' END
           AS status
FROM (
    SELECT source, report_date, line_id, report_date + due_after AS due_date,
           min(loaded_at::DATE) AS came_on
    FROM all_deliveries
    JOIN (VALUES ('engagement_metrics', 1), ('conversion_metrics', 2), ('product_metrics', 3))
        AS feeds (source, due_after) USING (source)
    GROUP BY ALL
)
GROUP BY source, report_date, due_date
