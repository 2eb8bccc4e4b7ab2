-- The top-users body of 2026-03-09 18:30 UTC: window labels and the ranked creators, ids as text.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
top AS (
    SELECT user_id, user_name, count(*) AS page_count,
           coalesce(list(title ORDER BY created_at, page_id) FILTER (WHERE title IS NOT NULL), []::VARCHAR[]) AS page_titles
    FROM resolved
    WHERE event_hour >= TIMESTAMPTZ '2026-03-09 11:00:00+00' AND event_hour < TIMESTAMPTZ '2026-03-09 17:00:00+00'
    GROUP BY user_id, user_name
    ORDER BY page_count DESC, user_id, user_name NULLS FIRST
    LIMIT 20
)
SELECT '11:00' AS time_start, '17:00' AS time_end,
       coalesce(list({'user_id': CAST(user_id AS VARCHAR), 'user_name': user_name, 'page_count': page_count,
                      'page_titles': page_titles}
                     ORDER BY page_count DESC, user_id, user_name NULLS FIRST),
                []::STRUCT(user_id VARCHAR, user_name VARCHAR, page_count BIGINT, page_titles VARCHAR[])[]) AS top_users
FROM top
