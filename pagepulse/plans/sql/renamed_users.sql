-- User ids seen under two or more non-empty names.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
)
SELECT user_id, list_sort(list(DISTINCT user_name)) AS names,
       arg_min(user_name, (created_at, page_id)) AS first_name,
       arg_max(user_name, (created_at, page_id)) AS last_name,
       count(*) AS page_count
FROM resolved
WHERE user_name IS NOT NULL AND user_name <> ''
GROUP BY user_id
HAVING count(DISTINCT user_name) >= 2
