WITH firsts AS (
    SELECT source, report_date, min(loaded_at) AS loaded_at FROM all_deliveries GROUP BY ALL
),
reached AS (
    SELECT days.report_date,
           min(later.loaded_at) FILTER (later.source = 'engagement_metrics') AS engagement_at,
           min(later.loaded_at) FILTER (later.source = 'conversion_metrics') AS conversion_at,
           min(later.loaded_at) FILTER (later.source = 'product_metrics') AS product_at
    FROM firsts AS days JOIN firsts AS later ON later.report_date >= days.report_date
    GROUP BY 1
)
SELECT *,
       CASE WHEN engagement_at IS NOT NULL AND conversion_at IS NOT NULL AND product_at IS NOT NULL
            THEN greatest(engagement_at, conversion_at, product_at) END AS ready_at,
       CASE WHEN conversion_at IS NOT DISTINCT FROM ready_at THEN 'conversion_metrics'
            WHEN engagement_at IS NOT DISTINCT FROM ready_at THEN 'engagement_metrics'
            ELSE 'product_metrics' END AS waited_for
FROM reached
