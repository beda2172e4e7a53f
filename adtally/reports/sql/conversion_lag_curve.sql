WITH lags AS (
    SELECT advertiser_id, attribution,
           if(day <= report_date, report_date - day, NULL)::INT AS lag_days,
           coalesce(sum(conversions), 0)::BIGINT AS conversions,
           coalesce(sum(revenue), 0)::DECIMAL(38, 9) AS revenue
    FROM current_conversions
    LEFT JOIN line_setups USING (line_id)
    LEFT JOIN date_values ON text = exposure_date
    GROUP BY ALL
)
SELECT *, CASE WHEN lag_days IS NOT NULL THEN
              sum(conversions) OVER (curve ORDER BY lag_days)
              / nullif(sum(conversions) OVER curve, 0)
          END AS cumulative_share
FROM lags
WINDOW curve AS (PARTITION BY advertiser_id, attribution, lag_days IS NULL)
