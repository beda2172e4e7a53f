SELECT * FROM conversion_metrics
QUALIFY row_number() OVER (PARTITION BY record_id, report_date ORDER BY revision DESC) = 1
