SELECT * FROM gold_meta
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY report_date DESC) = 1
