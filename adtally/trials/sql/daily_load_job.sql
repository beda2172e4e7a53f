WITH members AS (
    SELECT facts.campaign_id, meta.* EXCLUDE (campaign_id),
           coalesce(trim(campaign_name, ' '), '') = '' AS is_blank
    FROM (SELECT DISTINCT campaign_id, line_id FROM load_line_facts) AS facts
    LEFT JOIN (
        SELECT * FROM load_line_meta
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY report_date DESC) = 1
    ) AS meta ON meta.line_id = facts.line_id
),
flaws AS (
    SELECT campaign_id, 'no_meta' FROM members WHERE line_id IS NULL
    UNION
    SELECT campaign_id, 'missing_attribute' FROM members
    WHERE line_id IS NOT NULL AND (is_blank OR advertiser_id IS NULL OR budget IS NULL
                                   OR flight_start IS NULL OR flight_end IS NULL)
    UNION
    SELECT campaign_id, 'name_conflict' FROM members WHERE NOT is_blank
    GROUP BY 1 HAVING count(DISTINCT campaign_name) > 1
    UNION
    SELECT campaign_id, 'date_gap' FROM load_line_facts
    QUALIFY report_date - lag(report_date) OVER (PARTITION BY campaign_id ORDER BY report_date) > 7
),
sizes (dataset, run_order, staged_rows, gold_rows) AS (
    SELECT 'line', 1, (SELECT count(*) FROM staged_line), count(*) FROM load_line_facts
    UNION ALL SELECT 'age', 2, (SELECT count(*) FROM staged_age), count(*) FROM load_age_facts
    UNION ALL
    SELECT 'gender', 3, (SELECT count(*) FROM staged_gender), count(*) FROM load_gender_facts
    UNION ALL SELECT 'sku', 4, (SELECT count(*) FROM staged_sku), count(*) FROM load_sku_facts
    UNION ALL SELECT 'meta', 5, (SELECT count(*) FROM staged_meta), count(*) FROM load_line_meta
    UNION ALL
    SELECT 'history', 6, count(DISTINCT campaign_id), count(DISTINCT campaign_id)
    FROM load_line_facts
    UNION ALL SELECT 'discrepancy', 7, count(campaign_id), count(campaign_id) FROM flaws
)
SELECT dataset, run_order, start_date, end_date, coalesce(lower_bound + 1 < end_date, false) AS ran,
       if(ran, staged_rows, 0) AS staged_rows, if(ran OR run_order <= 5, gold_rows, 0) AS gold_rows
FROM sizes JOIN derived_windows USING (dataset)
