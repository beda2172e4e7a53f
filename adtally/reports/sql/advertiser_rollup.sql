WITH levels AS (
    SELECT CASE grouping(advertiser_id, campaign_id, line_id, ad_id)
               WHEN 0 THEN 'ad' WHEN 1 THEN 'line' WHEN 3 THEN 'campaign' WHEN 7 THEN 'advertiser'
               ELSE 'network' END AS level,
           advertiser_id, campaign_id, line_id, ad_id,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend
    FROM current_engagement LEFT JOIN line_setups USING (line_id)
    GROUP BY ROLLUP (advertiser_id, campaign_id, line_id, ad_id) HAVING count(*) > 0
)
SELECT *, if(level = 'network', NULL, spend::DOUBLE) / nullif(sum(spend) OVER (
              PARTITION BY level,
                           if(level IN ('campaign', 'line', 'ad'), advertiser_id, NULL),
                           if(level IN ('line', 'ad'), campaign_id, NULL),
                           if(level = 'ad', line_id, NULL)
          ), 0)::DOUBLE AS parent_share
FROM levels
