SELECT * FROM (
    SELECT line_id, report_date,
           CASE WHEN fresh.spend IS NULL THEN 'only_gold' WHEN gold.spend IS NULL THEN 'only_source'
                ELSE 'differs' END AS status,
           nullif(concat_ws(',',
               if(gold.impressions <> fresh.impressions, 'impressions', NULL),
               if(gold.clicks <> fresh.clicks, 'clicks', NULL),
               if(gold.spend <> fresh.spend, 'spend', NULL),
               if(gold.conversions <> fresh.conversions, 'conversions', NULL),
               if(gold.revenue <> fresh.revenue, 'revenue', NULL)), '') AS differing,
           gold.spend AS gold_spend, fresh.spend AS source_spend
    FROM (SELECT DISTINCT * FROM gold_line) AS gold
    FULL JOIN line_facts AS fresh USING (line_id, report_date)
)
WHERE (status <> 'differs' OR differing IS NOT NULL)
  AND report_date IN (SELECT report_date FROM gold_line
                      INTERSECT SELECT report_date FROM media_rows)
