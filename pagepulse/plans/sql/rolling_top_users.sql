-- The top-twenty report of every six-hour window starting on the hour from 2026-03-02 00:00 to 2026-03-15 18:00 UTC.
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
top_windows AS (
    SELECT w.time_start, w.time_end, r.user_id, r.user_name, count(*) AS page_count,
           coalesce(list(r.title ORDER BY r.created_at, r.page_id) FILTER (WHERE r.title IS NOT NULL), []::VARCHAR[]) AS page_titles
    FROM windows w JOIN resolved r ON r.event_hour >= w.time_start AND r.event_hour < w.time_end
    GROUP BY w.time_start, w.time_end, r.user_id, r.user_name
    QUALIFY row_number() OVER (PARTITION BY w.time_start, w.time_end
                               ORDER BY count(*) DESC, r.user_id, r.user_name NULLS FIRST) <= 20
)
SELECT time_start, time_end,
       CAST(row_number() OVER (PARTITION BY time_start ORDER BY page_count DESC, user_id, user_name NULLS FIRST) AS INTEGER) AS user_rank,
       user_id, user_name, page_count, page_titles
FROM top_windows
