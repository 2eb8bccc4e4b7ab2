-- Store keys written by two or more distinct versions (event_id, domain, title, user_id, user_name, is_bot).
WITH winners AS (
    SELECT event_hour, created_at, page_id, event_id AS winner_event_id
    FROM page_creates
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY ingest_batch DESC, event_id DESC NULLS LAST) = 1
),
versions AS (
    SELECT event_hour, created_at, page_id, count(*) AS row_count,
           count(DISTINCT (event_id, domain, title, user_id, user_name, is_bot)) AS version_count,
           coalesce(list_sort(list(DISTINCT domain) FILTER (WHERE domain IS NOT NULL)), []::VARCHAR[]) AS domains
    FROM page_creates
    GROUP BY event_hour, created_at, page_id
)
SELECT v.event_hour, v.created_at, v.page_id, v.row_count, v.version_count, v.domains, w.winner_event_id
FROM versions v JOIN winners w USING (event_hour, created_at, page_id)
WHERE v.version_count >= 2
