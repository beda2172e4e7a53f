WITH RECURSIVE slices (slice_no, opens) AS (
    SELECT 1, min(report_date) FROM staged_line
    UNION ALL
    SELECT slice_no + 1, (SELECT min(report_date) FROM staged_line WHERE report_date >= opens + 14)
    FROM slices WHERE opens IS NOT NULL
)
SELECT slice_no, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*) AS staged_rows, sum(spend) AS staged_spend,
       ((SELECT count(*) FROM (SELECT DISTINCT * FROM gold_line))
        + sum(count(*)) OVER (ORDER BY slice_no))::BIGINT AS gold_rows
FROM slices JOIN staged_line ON report_date BETWEEN opens AND opens + 13
GROUP BY slice_no
