-- The compacted table read back: one resolved row per store key, with its UTC date.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at, event_hour, ingest_batch, ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM resolved
