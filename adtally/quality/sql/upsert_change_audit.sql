WITH paired AS (
    SELECT report_date, gold.spend AS gold_spend, batch.spend AS batch_spend,
           gold.impressions = batch.impressions AND gold.clicks = batch.clicks
           AND gold.spend = batch.spend AND gold.conversions = batch.conversions
           AND gold.revenue = batch.revenue AS is_same
    FROM (SELECT DISTINCT * FROM gold_line) AS gold
    FULL JOIN line_facts AS batch USING (line_id, report_date)
)
SELECT report_date, count(*) FILTER (gold_spend IS NULL) AS inserted,
       count(*) FILTER (NOT is_same) AS updated, count(*) FILTER (is_same) AS unchanged,
       count(*) FILTER (batch_spend IS NULL) AS untouched,
       sum(coalesce(batch_spend, gold_spend)) - coalesce(sum(gold_spend), 0) AS spend_change
FROM paired GROUP BY 1
