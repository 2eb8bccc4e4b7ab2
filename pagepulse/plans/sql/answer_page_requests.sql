-- Every page request with a matching page id: the earliest resolved row of that id.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
firsts AS (
    SELECT page_id, domain, is_bot, created_at, title, user_id, user_name
    FROM resolved
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY created_at, domain NULLS FIRST) = 1
)
SELECT r.request_id, f.page_id, f.domain, f.is_bot, f.created_at, f.title, f.user_id, f.user_name
FROM api_requests r JOIN firsts f ON r.page_id = f.page_id
WHERE r.endpoint = '/category-b/page'
