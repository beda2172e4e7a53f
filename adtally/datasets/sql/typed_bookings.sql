SELECT campaign_data.* REPLACE (
    amount AS budget, starts.day AS flight_start, ends.day AS flight_end
)
FROM campaign_data
LEFT JOIN amount_values ON amount_values.text = budget
LEFT JOIN date_values AS starts ON starts.text = flight_start
LEFT JOIN date_values AS ends ON ends.text = flight_end
