WITH runs AS (
    SELECT DATE '2024-06-23' + days::INT AS run_date FROM range(5) AS offsets (days)
),
visible AS (
    SELECT run_date, feed, line_id, report_date, spend, revenue
    FROM (
        SELECT 1 AS feed, * FROM engagement_metrics
        UNION ALL BY NAME SELECT 2 AS feed, * FROM conversion_metrics
    )
    JOIN runs ON loaded_at <= run_date + INTERVAL 12 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY run_date, feed, record_id, report_date ORDER BY revision DESC) = 1
),
reach AS (
    SELECT run_date, min(last_date) AS reached
    FROM (SELECT run_date, feed, max(report_date) AS last_date FROM visible GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 2
),
bounds AS (
    SELECT run_date, reached, greatest(
               (SELECT max(report_date) FROM gold_line),
               max(reached) OVER (
                        ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ) AS loaded
    FROM reach
),
each_load AS (
    SELECT report_date, run_date, count(DISTINCT line_id) AS line_count,
           coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend,
           coalesce(sum(revenue), 0)::DECIMAL(38, 9) AS revenue
    FROM visible JOIN bounds USING (run_date)
    WHERE (loaded IS NULL OR report_date > loaded - 12) AND report_date <= reached
    GROUP BY ALL
),
per_day AS (
    SELECT report_date, count(*)::INT AS loads, arg_min(spend, run_date) AS first_spend,
           arg_max(line_count, run_date) AS gold_rows, arg_max(spend, run_date) AS gold_spend,
           arg_max(revenue, run_date) AS gold_revenue
    FROM each_load GROUP BY ALL
)
SELECT per_day.*, final_spend, gold_spend - first_spend AS recovered_spend,
       final_spend - gold_spend AS missed_spend
FROM per_day
JOIN (SELECT report_date, sum(spend) AS final_spend FROM media_rows GROUP BY 1) USING (report_date)
