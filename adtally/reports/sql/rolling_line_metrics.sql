SELECT today.line_id, today.report_date,
       sum(past.spend) FILTER (today.report_date - past.report_date < 12) AS spend_12d,
       sum(past.revenue) FILTER (today.report_date - past.report_date < 12) AS revenue_12d,
       coalesce(sum(past.spend) FILTER (today.report_date - past.report_date BETWEEN 12 AND 23), 0)
           AS prior_spend_12d,
       sum(past.spend) AS spend_to_date,
       revenue_12d::DOUBLE / nullif(spend_12d, 0)::DOUBLE AS roas_12d
FROM line_facts AS today
JOIN line_facts AS past ON past.line_id = today.line_id AND past.report_date <= today.report_date
GROUP BY 1, 2
