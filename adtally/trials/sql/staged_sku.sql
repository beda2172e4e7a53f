SELECT sku_facts.* FROM sku_facts
JOIN derived_windows ON dataset = 'sku' AND report_date > lower_bound AND report_date < end_date
