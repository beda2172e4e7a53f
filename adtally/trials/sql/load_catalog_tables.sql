WITH reloaded AS (
    SELECT * FROM line_facts WHERE report_date > '2024-04-09' AND report_date < '2024-04-17'
)
SELECT * FROM load_line_facts ANTI JOIN reloaded USING (line_id, report_date)
UNION SELECT * FROM reloaded
