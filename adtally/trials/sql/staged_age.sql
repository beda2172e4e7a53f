SELECT age_facts.* FROM age_facts
JOIN derived_windows ON dataset = 'age' AND report_date > lower_bound AND report_date < end_date
