SELECT * FROM gold_line UNION SELECT * FROM staged_line
