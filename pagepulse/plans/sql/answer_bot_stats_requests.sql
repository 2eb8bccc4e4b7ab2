-- Every bot-stats request: bot-created pages per site in the request's report window.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
reqs AS (
    SELECT request_id, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
    FROM api_requests WHERE endpoint = '/category-a/bot-creation-stats'
),
windows AS (SELECT DISTINCT time_start, time_start + INTERVAL 6 HOUR AS time_end FROM reqs),
bot_windows AS (
    SELECT w.time_start, w.time_end, r.domain, count(*) AS created_by_bots
    FROM windows w JOIN resolved r ON r.event_hour >= w.time_start AND r.event_hour < w.time_end
    WHERE r.is_bot AND r.domain IS NOT NULL
    GROUP BY w.time_start, w.time_end, r.domain
)
SELECT q.request_id, b.time_start, b.time_end, b.domain, b.created_by_bots
FROM reqs q JOIN bot_windows b USING (time_start)
