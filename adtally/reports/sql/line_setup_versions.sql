WITH saves AS (
    SELECT DISTINCT line_id, updated_at, campaign_id, lower(trim(status, ' ')) AS status, budget
    FROM typed_bookings
),
marked AS (
    SELECT *, row_number() OVER history = 1
              OR campaign_id IS DISTINCT FROM lag(campaign_id) OVER history
              OR status IS DISTINCT FROM lag(status) OVER history
              OR budget IS DISTINCT FROM lag(budget) OVER history AS starts
    FROM saves WINDOW history AS (PARTITION BY line_id ORDER BY updated_at)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY line_id ORDER BY updated_at))::INT AS version_no
    FROM marked
)
SELECT line_id, version_no, campaign_id, status, budget, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY line_id ORDER BY version_no) AS valid_to,
       count(*) AS saves
FROM numbered GROUP BY 1, 2, 3, 4, 5
