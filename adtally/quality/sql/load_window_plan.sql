WITH windows AS (
    SELECT dataset, given.scenario, coalesce(given.start_date, start_date) AS start_date,
           coalesce(given.start_date, lower_bound) AS lower_bound,
           coalesce(given.end_date, end_date) AS end_date
    FROM (
        SELECT *, unnest([
            {scenario: 'derived', start_date: NULL, end_date: NULL},
            {scenario: 'start_given', start_date: DATE '2024-06-28', end_date: NULL},
            {scenario: 'end_given', start_date: NULL, end_date: DATE '2024-04-22'},
            {scenario: 'both_given', start_date: DATE '2024-05-01', end_date: DATE '2024-05-09'}
        ]) AS given
        FROM derived_windows WHERE dataset NOT IN ('history', 'discrepancy')
    )
)
SELECT dataset, scenario, start_date, end_date,
       coalesce(lower_bound + 1 < end_date, false) AS should_run,
       (SELECT count(*) FROM all_deliveries
        WHERE (source = 'product_metrics') = (dataset = 'sku')
          AND report_date > lower_bound AND report_date < end_date) AS source_rows
FROM windows
