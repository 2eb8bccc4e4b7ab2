-- Pages per user id created from 2026-03-08 00:00 to 2026-03-10 00:00 UTC inclusive, with the first name seen.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT user_id, arg_min(user_name, (created_at, page_id)) AS user_name, count(*) AS page_count
FROM resolved
WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-08 00:00:00+00' AND TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND user_id <> 0 AND user_name IS NOT NULL AND user_name <> ''
GROUP BY user_id
ORDER BY user_id
