SELECT source, report_date, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS current_rows,
       count(*) FILTER (revision > 1) AS revised_rows, sum(deliveries - 1)::BIGINT AS rows_shed
FROM (
    SELECT source, report_date, record_id, count(*) AS deliveries, max(revision) AS revision
    FROM all_deliveries GROUP BY ALL
)
GROUP BY source, report_date
