SELECT line_facts.* FROM line_facts
JOIN derived_windows ON dataset = 'line' AND report_date > lower_bound AND report_date < end_date
