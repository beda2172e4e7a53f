SELECT line_id, if(report_date < flight_start, 'before', 'after') AS side, campaign_id,
       count(DISTINCT report_date) AS day_count,
       max(if(report_date < flight_start,
              flight_start - report_date, report_date - flight_end))::INT
           AS max_days_out,
       sum(impressions)::BIGINT AS impressions, coalesce(sum(spend), 0)::DECIMAL(38, 9) AS spend
FROM current_engagement JOIN line_setups USING (line_id)
WHERE impressions > 0 AND (report_date < flight_start OR report_date > flight_end)
GROUP BY ALL
