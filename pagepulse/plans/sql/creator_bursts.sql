-- Runs of one user's page creations separated by more than an hour.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, user_id DESC) = 1
),
marked AS (
    SELECT user_id, created_at,
           coalesce(created_at - lag(created_at) OVER w > INTERVAL 1 HOUR, true) AS starts
    FROM resolved WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT user_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS page_count
FROM numbered GROUP BY user_id, burst
