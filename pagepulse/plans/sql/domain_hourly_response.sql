-- The hourly-stats body of 2026-03-09 18:30 UTC: per non-empty hour, labels and one-entry maps by site.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
counts AS (
    SELECT event_hour, domain, count(*) AS page_count
    FROM resolved
    WHERE event_hour >= TIMESTAMPTZ '2026-03-09 11:00:00+00' AND event_hour < TIMESTAMPTZ '2026-03-09 17:00:00+00'
      AND domain IS NOT NULL
    GROUP BY event_hour, domain
)
SELECT strftime(event_hour AT TIME ZONE 'UTC', '%H:%M') AS time_start,
       strftime((event_hour + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%H:%M') AS time_end,
       list(map([domain], [page_count]) ORDER BY domain) AS statistics
FROM counts
GROUP BY event_hour
ORDER BY event_hour
