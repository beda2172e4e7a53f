WITH runs AS (
    SELECT 1 AS run_no, max(report_date) AS start_date, DATE '2024-05-16' AS end_date,
           count(*) AS gold_rows, sum(spend) AS gold_spend
    FROM (SELECT DISTINCT * FROM gold_line)
    UNION ALL
    SELECT unnest([2, 3]), unnest([(SELECT max(report_date) FROM gold_line), max(report_date)]),
           (SELECT end_date FROM derived_windows WHERE dataset = 'line'), count(*), sum(spend)
    FROM load_line_facts
)
SELECT run_no, start_date, end_date,
       CASE WHEN end_date IS NULL OR start_date + 1 >= end_date THEN 'skipped'
            WHEN run_no = 1 THEN 'stopped' ELSE 'loaded' END AS outcome,
       gold_rows, coalesce(gold_spend, 0) AS gold_spend
FROM runs
