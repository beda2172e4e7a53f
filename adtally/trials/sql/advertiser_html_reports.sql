SELECT advertiser_id, count(*) AS line_count,
       '<p><b><u>Advertiser ' || advertiser_id || '</u></b></p><div><table>'
       || '<tr><th>line</th><th>campaign</th><th>spend</th></tr>'
       || string_agg(
           '<tr><td>' || line_id || '</td><td>'
           || coalesce(campaign_name.replace('&', '&amp;').replace('<', '&lt;')
                       .replace('>', '&gt;'),
                       'None')
           || '</td><td>' || spend || '</td></tr>', '' ORDER BY line_id)
       || '</table></div><div> </div>' AS html
FROM (
    SELECT line_id, sum(spend) AS spend FROM (SELECT DISTINCT * FROM gold_line)
    WHERE report_date BETWEEN '2024-04-09' AND '2024-04-20' GROUP BY 1
)
JOIN line_descriptions USING (line_id)
WHERE advertiser_id IS NOT NULL
GROUP BY 1
