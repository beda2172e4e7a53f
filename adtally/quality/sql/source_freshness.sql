WITH extents AS (
    SELECT source, min(report_date) AS first_date, max(report_date) AS last_date,
           max(loaded_at) AS last_loaded_at
    FROM (VALUES ('engagement_metrics'), ('conversion_metrics'), ('product_metrics'))
        AS names (source)
    LEFT JOIN all_deliveries USING (source)
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM all_deliveries
        WHERE source = extents.source AND report_date = last_date) AS last_day_rows,
       (max(last_date) OVER () - last_date)::INT AS days_behind,
       if(count(last_date) OVER () = 3, min(last_date) OVER () + 1, NULL) AS common_end,
       if(count(last_date) OVER () = 3, last_date = min(last_date) OVER (), last_date IS NULL)
           AS holds_back
FROM extents
