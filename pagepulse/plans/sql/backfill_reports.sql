-- The three report tables after the report job ran at every hour from 2026-03-02 07:00 to 2026-03-16 01:00 UTC.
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
hours AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS h FROM range(336) t(i)),
bot_windows AS (
    SELECT w.time_start, w.time_end, r.domain, count(*) AS created_by_bots
    FROM windows w JOIN resolved r ON r.event_hour >= w.time_start AND r.event_hour < w.time_end
    WHERE r.is_bot AND r.domain IS NOT NULL
    GROUP BY w.time_start, w.time_end, r.domain
),
top_windows AS (
    SELECT w.time_start, w.time_end, r.user_id, r.user_name, count(*) AS page_count,
           coalesce(list(r.title ORDER BY r.created_at, r.page_id) FILTER (WHERE r.title IS NOT NULL), []::VARCHAR[]) AS page_titles
    FROM windows w JOIN resolved r ON r.event_hour >= w.time_start AND r.event_hour < w.time_end
    GROUP BY w.time_start, w.time_end, r.user_id, r.user_name
    QUALIFY row_number() OVER (PARTITION BY w.time_start, w.time_end
                               ORDER BY count(*) DESC, r.user_id, r.user_name NULLS FIRST) <= 20
)
SELECT 'domain_hourly_stats' AS report, event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain,
       CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS user_name, count(*) AS page_count,
       CAST(NULL AS VARCHAR[]) AS page_titles
FROM resolved
WHERE domain IS NOT NULL AND event_hour IN (SELECT h FROM hours)
GROUP BY event_hour, domain
UNION ALL
SELECT 'bot_creation_stats', time_start, time_end, domain, NULL, NULL, created_by_bots, NULL FROM bot_windows
UNION ALL
SELECT 'top_users', time_start, time_end, NULL, user_id, user_name, page_count, page_titles FROM top_windows
