WITH table_rows (section_no, row_no, cells) AS (
    SELECT 1, row_number() OVER (ORDER BY dataset, report_date, metric),
           concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'None')))
    FROM check_gold_vs_source
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY dataset),
           concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'None')))
    FROM check_report_date_rows
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY finding),
           concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'None')))
    FROM check_meta_completeness
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY report_date),
           concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'None')))
    FROM check_two_sided_period
    UNION ALL
    VALUES (1, 0, 'dataset|report_date|metric|source_value|gold_value|delta|status'),
           (2, 0, 'dataset|report_date|row_count|copy_count|line_count|latest_date|status'),
           (3, 0, 'finding|lines_checked|lines_failing|status'),
           (4, 0, 'report_date|line_revenue|sku_sales|delta|status')
)
SELECT section_no, row_no,
       ['check_gold_vs_source', 'check_report_date_rows', 'check_meta_completeness',
        'check_two_sided_period'][section_no] AS title,
       cells
FROM table_rows
