SELECT * FROM gold_meta ANTI JOIN staged_meta USING (line_id)
UNION
SELECT fresh.* REPLACE (
    coalesce(fresh.campaign_id, kept.campaign_id) AS campaign_id,
    coalesce(fresh.advertiser_id, kept.advertiser_id) AS advertiser_id,
    if(regexp_matches(fresh.campaign_name, '[^ ]'), fresh.campaign_name, kept.campaign_name)
        AS campaign_name,
    coalesce(fresh.budget, kept.budget) AS budget,
    coalesce(fresh.flight_start, kept.flight_start) AS flight_start,
    coalesce(fresh.flight_end, kept.flight_end) AS flight_end
)
FROM staged_meta AS fresh LEFT JOIN line_descriptions AS kept USING (line_id)
