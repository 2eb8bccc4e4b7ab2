-- The earliest resolved row of page 200000001 (by time, then site with null first).
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT page_id, domain, is_bot, created_at, title, user_id, user_name
FROM resolved WHERE page_id = 200000001
ORDER BY created_at, domain NULLS FIRST
LIMIT 1
