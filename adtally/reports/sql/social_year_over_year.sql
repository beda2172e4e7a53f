WITH weeks AS (
    SELECT origin, fiscal_year, fiscal_week, sum(spend) AS spend
    FROM social_rows JOIN fiscal_calendar ON calendar_date = report_date
    GROUP BY ALL
)
SELECT weeks.*,
       sum(weeks.spend) OVER (
           PARTITION BY weeks.origin, weeks.fiscal_year ORDER BY weeks.fiscal_week)
           AS year_to_date_spend,
       earlier.spend AS prior_spend,
       weeks.spend::DOUBLE / nullif(earlier.spend, 0)::DOUBLE AS growth_ratio
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.origin = weeks.origin AND earlier.fiscal_week = weeks.fiscal_week
    AND earlier.fiscal_year = weeks.fiscal_year - 1
