-- The bot report of every six-hour window starting on the hour from 2026-03-02 00:00 to 2026-03-15 18:00 UTC.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
windows AS (
    SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS time_start,
           TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i + 6) AS time_end
    FROM range(331) t(i)
),
bot_windows AS (
    SELECT w.time_start, w.time_end, r.domain, count(*) AS created_by_bots
    FROM windows w JOIN resolved r ON r.event_hour >= w.time_start AND r.event_hour < w.time_end
    WHERE r.is_bot AND r.domain IS NOT NULL
    GROUP BY w.time_start, w.time_end, r.domain
)
SELECT * FROM bot_windows
