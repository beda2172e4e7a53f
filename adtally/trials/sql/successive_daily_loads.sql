WITH runs AS (
    SELECT DATE '2024-06-23' + days::INT AS run_date FROM range(5) AS offsets (days)
),
visible AS (
    SELECT run_date, feed, line_id, report_date, spend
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
               (SELECT lower_bound FROM derived_windows WHERE dataset = 'line'),
               max(reached) OVER (
                        ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ) AS loaded
    FROM reach
),
added AS (
    SELECT report_date, run_date, count(DISTINCT line_id) AS gold_rows,
           coalesce(sum(spend), 0)::DECIMAL(38, 9) AS gold_spend
    FROM visible JOIN bounds USING (run_date)
    WHERE report_date > loaded AND report_date <= reached
    GROUP BY ALL
)
SELECT added.*, final_spend, final_spend - gold_spend AS missed_spend
FROM added
JOIN (SELECT report_date, sum(spend) AS final_spend FROM media_rows GROUP BY 1) USING (report_date)
