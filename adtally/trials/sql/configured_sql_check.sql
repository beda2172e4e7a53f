WITH wanted AS (
    SELECT DISTINCT unnest(['line', 'age', 'gender']) AS dataset, line_id, report_date
    FROM media_rows
    UNION SELECT 'sku', line_id, report_date FROM current_products
),
days AS (
    SELECT report_date,
           count(wanted.line_id) FILTER (dataset = 'line') AS media_lines,
           count(wanted.line_id) FILTER (dataset = 'sku') AS product_lines,
           [count(*) FILTER (gold.line_id IS NULL AND dataset = 'line'),
            count(*) FILTER (gold.line_id IS NULL AND dataset = 'age'),
            count(*) FILTER (gold.line_id IS NULL AND dataset = 'gender'),
            count(*) FILTER (gold.line_id IS NULL AND dataset = 'sku'),
            count(wanted.line_id) FILTER (
                dataset = 'line' AND wanted.line_id NOT IN (SELECT line_id FROM gold_meta))
           ] AS missing
    FROM wanted
    FULL JOIN (SELECT DISTINCT dataset, line_id, report_date FROM all_gold_facts) AS gold
        USING (dataset, line_id, report_date)
    WHERE report_date BETWEEN '2024-04-09' AND '2024-04-21'
    GROUP BY report_date
)
SELECT 1 AS section_no, row_no, 'Source lines that reached the curated tables' AS title, cells
FROM (
    SELECT row_number() OVER (ORDER BY report_date) AS row_no,
           concat_ws('|', report_date, media_lines, product_lines, array_to_string(missing, '|'),
                     if(list_sum(missing) = 0, 'ok', 'incomplete')) AS cells
    FROM days
    UNION ALL
    SELECT 0, 'report_date|media_lines|product_lines|not_in_line|not_in_age|not_in_gender|'
              || 'not_in_sku|not_described|status'
)
