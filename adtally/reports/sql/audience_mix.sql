WITH shares AS (
    SELECT *,
           impressions / nullif(sum(impressions) OVER campaign, 0) AS impression_share,
           conversions / nullif(sum(conversions) OVER campaign, 0) AS conversion_share
    FROM (
        SELECT campaign_id, age_band, gender, sum(impressions)::BIGINT AS impressions,
               sum(conversions)::BIGINT AS conversions
        FROM media_rows GROUP BY ALL
    )
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT *, conversion_share / nullif(impression_share, 0) AS conversion_index FROM shares
