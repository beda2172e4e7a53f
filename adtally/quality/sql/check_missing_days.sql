WITH gaps AS (
    SELECT dataset, line_id, report_date + 1 AS gap_start,
           lead(report_date) OVER (PARTITION BY dataset, line_id ORDER BY report_date) - 1
               AS gap_end
    FROM all_gold_facts WHERE dataset <> 'sku'
    QUALIFY gap_end >= gap_start
),
loaded AS (
    SELECT DISTINCT dataset, report_date FROM all_gold_facts
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS missing_days,
       (gap_end - gap_start + 1 - count(report_date))::INT AS unloaded_days
FROM gaps
LEFT JOIN loaded ON loaded.dataset = gaps.dataset AND report_date BETWEEN gap_start AND gap_end
GROUP BY 1, 2, 3, 4
