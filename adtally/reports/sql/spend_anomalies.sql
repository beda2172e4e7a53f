WITH days AS (
    SELECT line_id, report_date, coalesce(sum(spend), 0)::DECIMAL(30, 8) AS spend
    FROM current_engagement GROUP BY ALL
),
histories AS (
    SELECT today.*, list(earlier.spend ORDER BY earlier.spend) AS history, count(*)::INT AS n
    FROM days AS today
    JOIN days AS earlier
        ON earlier.line_id = today.line_id
        AND today.report_date - earlier.report_date BETWEEN 1 AND 12
    GROUP BY ALL
),
medians AS (
    SELECT *, (history[(n + 1) // 2] + history[n // 2 + 1]) * 0.5 AS middle FROM histories
)
SELECT line_id, report_date, spend::DECIMAL(38, 9) AS spend, middle::DECIMAL(38, 9) AS median_spend,
       n AS history_days, if(spend > middle, 'spike', 'drop') AS kind
FROM medians
WHERE n >= 6 AND middle > 0 AND (spend > 3 * middle OR 3 * spend < middle)
