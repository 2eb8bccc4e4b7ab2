-- Resolved rows with a site that arrived after the last ok report run covering their hour.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
covered AS (
    SELECT to_timestamp(floor(epoch(as_of) / 3600) * 3600) - INTERVAL 7 HOUR + to_hours(i) AS event_hour, started_at
    FROM refresh_runs, range(6) t(i)
    WHERE status = 'ok'
),
last_run AS (SELECT event_hour, max(started_at) AS last_run_started FROM covered GROUP BY event_hour)
SELECT r.event_hour, r.created_at, r.page_id, r.domain, r.ingested_at, l.last_run_started
FROM resolved r LEFT JOIN last_run l USING (event_hour)
WHERE r.domain IS NOT NULL AND (l.last_run_started IS NULL OR r.ingested_at > l.last_run_started)
