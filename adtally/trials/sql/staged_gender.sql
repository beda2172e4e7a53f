SELECT gender_facts.* FROM gender_facts
JOIN derived_windows ON dataset = 'gender' AND report_date > lower_bound AND report_date < end_date
