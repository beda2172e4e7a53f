SELECT * FROM gold_age UNION SELECT * FROM staged_age
