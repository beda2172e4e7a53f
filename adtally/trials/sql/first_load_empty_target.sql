SELECT * FROM gender_facts
WHERE report_date < (SELECT end_date FROM derived_windows WHERE dataset = 'gender')
