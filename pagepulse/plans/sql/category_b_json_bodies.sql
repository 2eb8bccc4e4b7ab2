-- The five lookup endpoint bodies as JSON text, for user 18804, site 'en.encyclopedia.example', page 200000001
-- and the range 2026-03-08 00:00 to 2026-03-10 00:00 UTC.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
detail AS (
    SELECT page_id, domain, is_bot, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS timestamp,
           title, user_id, user_name
    FROM resolved WHERE page_id = 200000001
    ORDER BY created_at, domain NULLS FIRST LIMIT 1
),
active AS (
    SELECT user_id, arg_min(user_name, (created_at, page_id)) AS user_name, count(*) AS page_count
    FROM resolved
    WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-08 00:00:00+00' AND TIMESTAMPTZ '2026-03-10 00:00:00+00'
      AND user_id <> 0 AND user_name IS NOT NULL AND user_name <> ''
    GROUP BY user_id
)
SELECT '/category-b/domains' AS endpoint,
       CAST(to_json(coalesce((SELECT list(DISTINCT domain ORDER BY domain) FROM resolved WHERE domain IS NOT NULL), [])) AS VARCHAR) AS body
UNION ALL
SELECT '/category-b/pages-by-user',
       CAST(to_json(coalesce((SELECT list({'page_id': page_id, 'title': title, 'domain': domain,
                                            'timestamp': strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')}
                                           ORDER BY created_at, page_id)
                              FROM resolved WHERE user_id = 18804), [])) AS VARCHAR)
UNION ALL
SELECT '/category-b/domain-count',
       CAST((SELECT count(*) FROM resolved WHERE domain = 'en.encyclopedia.example') AS VARCHAR)
UNION ALL
SELECT '/category-b/page',
       coalesce((SELECT CAST(to_json(d) AS VARCHAR) FROM detail d), '{"detail":"Page not found"}')
UNION ALL
SELECT '/category-b/active-users',
       CAST(to_json(coalesce((SELECT list({'user_id': user_id, 'user_name': user_name, 'page_count': page_count}
                                           ORDER BY user_id) FROM active), [])) AS VARCHAR)
