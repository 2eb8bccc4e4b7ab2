-- The bot-stats body of 2026-03-09 18:30 UTC: window labels and bot counts by site.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
counts AS (
    SELECT domain, count(*) AS created_by_bots
    FROM resolved
    WHERE event_hour >= TIMESTAMPTZ '2026-03-09 11:00:00+00' AND event_hour < TIMESTAMPTZ '2026-03-09 17:00:00+00'
      AND domain IS NOT NULL AND is_bot
    GROUP BY domain
)
SELECT '11:00' AS time_start, '17:00' AS time_end,
       coalesce(list({'domain': domain, 'created_by_bots': created_by_bots} ORDER BY domain),
                []::STRUCT(domain VARCHAR, created_by_bots BIGINT)[]) AS statistics
FROM counts
