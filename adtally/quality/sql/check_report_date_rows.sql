WITH counts AS (
    SELECT names.dataset, count(*) FILTER (report_date = '2024-04-21') AS row_count,
           count(DISTINCT facts) FILTER (report_date = '2024-04-21') AS distinct_rows,
           count(DISTINCT line_id) FILTER (report_date = '2024-04-21') AS line_count,
           max(report_date) AS latest_date
    FROM (VALUES ('line'), ('age'), ('gender'), ('sku')) AS names (dataset)
    LEFT JOIN all_gold_facts AS facts ON facts.dataset = names.dataset
    GROUP BY 1
)
SELECT dataset, DATE '2024-04-21' AS report_date, row_count,
       row_count - distinct_rows AS copy_count, line_count, latest_date,
       CASE WHEN row_count = 0 THEN 'missing' WHEN copy_count > 0 THEN 'repeated' ELSE 'ok' END
           AS status
FROM counts
