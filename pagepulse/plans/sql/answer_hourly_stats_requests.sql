-- Every hourly-stats request: counts per hour and site of the request's report window.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
reqs AS (
    SELECT request_id, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
    FROM api_requests WHERE endpoint = '/category-a/domain-hourly-stats'
)
SELECT q.request_id, r.event_hour AS hour_bucket, r.domain, count(*) AS page_count
FROM reqs q JOIN resolved r ON r.event_hour >= q.time_start AND r.event_hour < q.time_start + INTERVAL 6 HOUR
WHERE r.domain IS NOT NULL
GROUP BY q.request_id, r.event_hour, r.domain
