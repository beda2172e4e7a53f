SELECT *, spend::DOUBLE / (budget::DOUBLE * elapsed_days / flight_days) AS pace
FROM (
    SELECT setup.line_id, campaign_id, budget, (flight_end - flight_start + 1)::INT AS flight_days,
           (DATE '2024-06-15' - flight_start + 1)::INT AS elapsed_days,
           coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend
    FROM line_setups AS setup
    LEFT JOIN current_engagement AS delivery
        ON delivery.line_id = setup.line_id AND report_date BETWEEN flight_start AND '2024-06-15'
    WHERE budget > 0 AND DATE '2024-06-15' BETWEEN flight_start AND flight_end
    GROUP BY ALL
)
