SELECT campaign_id, count(*) AS day_count,
       regr_slope(ln(revenue), ln(spend)) AS elasticity,
       regr_intercept(ln(revenue), ln(spend)) AS intercept,
       if(count(DISTINCT revenue) > 1, corr(ln(revenue), ln(spend)) ^ 2, NULL) AS r_squared
FROM (
    SELECT campaign_id, report_date, sum(spend) AS spend, sum(revenue) AS revenue
    FROM media_rows WHERE campaign_id IS NOT NULL GROUP BY ALL
)
WHERE spend > 0 AND revenue > 0
GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT spend) > 1
