-- Pages, bot-created pages and bot share per site and hour over all history.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT event_hour AS hour_bucket, domain, count(*) AS page_count,
       count(*) FILTER (WHERE is_bot) AS bot_count,
       CAST(count(*) FILTER (WHERE is_bot) AS DOUBLE) / count(*) AS bot_share
FROM resolved WHERE domain IS NOT NULL
GROUP BY event_hour, domain
