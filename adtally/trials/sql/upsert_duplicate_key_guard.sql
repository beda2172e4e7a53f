SELECT line_id, report_date, sku, count(*) AS staged_rows, count(DISTINCT record_id) AS records,
       count(DISTINCT (record_id, revision)) AS versions,
       CASE WHEN records > 1 THEN 'several_records' WHEN versions > 1 THEN 'revisions'
            ELSE 'copies' END AS cause
FROM product_metrics
WHERE report_date > (SELECT lower_bound FROM derived_windows WHERE dataset = 'sku')
GROUP BY 1, 2, 3 HAVING count(*) > 1
