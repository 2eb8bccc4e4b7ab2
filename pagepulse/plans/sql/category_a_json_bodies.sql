-- The three report endpoint bodies of 2026-03-09 18:30 UTC as JSON text.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
win AS (
    SELECT * FROM resolved
    WHERE event_hour >= TIMESTAMPTZ '2026-03-09 11:00:00+00' AND event_hour < TIMESTAMPTZ '2026-03-09 17:00:00+00'
),
hourly AS (
    SELECT event_hour, domain, count(*) AS page_count FROM win WHERE domain IS NOT NULL GROUP BY event_hour, domain
),
hours AS (
    SELECT event_hour,
           {'time_start': strftime(event_hour AT TIME ZONE 'UTC', '%H:%M'),
            'time_end': strftime((event_hour + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%H:%M'),
            'statistics': list(map([domain], [page_count]) ORDER BY domain)} AS body
    FROM hourly GROUP BY event_hour
),
bots AS (
    SELECT domain, count(*) AS created_by_bots FROM win WHERE is_bot AND domain IS NOT NULL GROUP BY domain
),
top AS (
    SELECT user_id, user_name, count(*) AS page_count,
           coalesce(list(title ORDER BY created_at, page_id) FILTER (WHERE title IS NOT NULL), []::VARCHAR[]) AS page_titles
    FROM win GROUP BY user_id, user_name
    ORDER BY page_count DESC, user_id, user_name NULLS FIRST
    LIMIT 20
)
SELECT '/category-a/domain-hourly-stats' AS endpoint,
       CAST(to_json(coalesce((SELECT list(body ORDER BY event_hour) FROM hours), [])) AS VARCHAR) AS body
UNION ALL
SELECT '/category-a/bot-creation-stats',
       CAST(to_json({'time_start': '11:00', 'time_end': '17:00',
                     'statistics': coalesce((SELECT list({'domain': domain, 'created_by_bots': created_by_bots} ORDER BY domain) FROM bots), [])}) AS VARCHAR)
UNION ALL
SELECT '/category-a/top-users',
       CAST(to_json({'time_start': '11:00', 'time_end': '17:00',
                     'top_users': coalesce((SELECT list({'user_id': CAST(user_id AS VARCHAR), 'user_name': user_name,
                                                         'page_count': page_count, 'page_titles': page_titles}
                                                        ORDER BY page_count DESC, user_id, user_name NULLS FIRST) FROM top), [])}) AS VARCHAR)
