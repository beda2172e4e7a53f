SELECT * FROM line_facts
