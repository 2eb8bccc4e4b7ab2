-- The resolved pages of every user id that a pages-by-user request names.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT user_id, page_id, title, domain, created_at FROM resolved
WHERE user_id IN (SELECT user_id FROM api_requests WHERE endpoint = '/category-b/pages-by-user')
