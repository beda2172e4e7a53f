WITH RECURSIVE descent (line_id, root_line_id, depth) AS (
    SELECT line_id, line_id, 0 FROM line_setups
    WHERE renews_line_id IS NULL OR renews_line_id NOT IN (SELECT line_id FROM campaign_data)
    UNION ALL
    SELECT child.line_id, root_line_id, depth + 1
    FROM descent JOIN line_setups AS child ON child.renews_line_id = descent.line_id
)
SELECT line_id, root_line_id, depth,
       nullif(count(depth) OVER (PARTITION BY root_line_id), 0) AS family_size,
       depth IS NULL AS looped
FROM line_setups LEFT JOIN descent USING (line_id)
