SELECT * FROM gold_gender UNION SELECT * FROM staged_gender
