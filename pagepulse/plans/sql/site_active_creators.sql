-- Distinct user ids per site in every window of 6, 24 and 168 hours from 2026-03-02 to 2026-03-16 UTC.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, user_id DESC NULLS LAST, domain DESC NULLS LAST) = 1
),
windows AS (
    SELECT h AS window_hours, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS time_start
    FROM (VALUES (6), (24), (168)) w(h), range(336) t(i) WHERE i + h <= 336
),
active AS (SELECT DISTINCT domain, user_id, event_hour FROM resolved WHERE domain IS NOT NULL)
SELECT w.window_hours, w.time_start, w.time_start + to_hours(w.window_hours) AS time_end, a.domain, count(DISTINCT a.user_id) AS creators
FROM windows w JOIN active a ON a.event_hour >= w.time_start AND a.event_hour < w.time_start + to_hours(w.window_hours)
GROUP BY ALL
