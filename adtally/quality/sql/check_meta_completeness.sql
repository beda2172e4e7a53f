WITH checked AS (
    SELECT meta.*, (SELECT count(*) FROM gold_meta WHERE line_id = facts.line_id) AS meta_rows
    FROM (SELECT DISTINCT line_id FROM all_gold_facts WHERE report_date = '2024-04-21') AS facts
    LEFT JOIN line_descriptions AS meta ON meta.line_id = facts.line_id
),
counts AS (
    SELECT count(*) AS lines_checked,
           count(*) FILTER (meta_rows = 0) AS no_meta,
           count(*) FILTER (meta_rows > 1) AS repeated_meta,
           count(*) FILTER (report_date < '2024-04-21') AS stale_meta,
           count(line_id) - count(campaign_id) AS campaign_id,
           count(line_id) - count(advertiser_id) AS advertiser_id,
           count(line_id) - count(nullif(trim(campaign_name, ' '), '')) AS campaign_name,
           count(line_id) - count(budget) AS budget,
           count(line_id) - count(flight_start) AS flight_start,
           count(line_id) - count(flight_end) AS flight_end
    FROM checked
)
SELECT finding, lines_checked, lines_failing, if(lines_failing = 0, 'ok', 'failed') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (lines_checked)) INTO NAME finding VALUE lines_failing)
