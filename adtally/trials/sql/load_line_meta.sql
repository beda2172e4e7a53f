SELECT * FROM gold_meta ANTI JOIN staged_meta USING (line_id)
UNION SELECT * FROM staged_meta
