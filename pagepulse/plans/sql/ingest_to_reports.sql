-- The reports of every six-hour window, straight from the topic's storable messages.
WITH docs AS (SELECT msg_time, topic_partition, msg_offset, msg_value, decode(msg_value) AS doc FROM topic_messages),
parsed AS (
    SELECT *,
           CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS obj
    FROM docs
),
fields AS (
    SELECT *,
           json_extract_string(obj, '$.page_id') AS page_id_text,
           json_extract_string(obj, '$.performer.user_id') AS user_id_text,
           json_extract_string(obj, '$.rev_timestamp') AS time_text
    FROM parsed
),
rows AS (
    SELECT *,
           json_extract_string(obj, '$.meta.id') AS event_id,
           CASE WHEN regexp_full_match(page_id_text, '[+-]?[0-9]+') THEN TRY_CAST(page_id_text AS BIGINT) END AS page_id,
           json_extract_string(obj, '$.meta.domain') AS domain,
           json_extract_string(obj, '$.page_title') AS title,
           CASE WHEN regexp_full_match(user_id_text, '[+-]?[0-9]+') THEN TRY_CAST(user_id_text AS BIGINT) END AS user_id,
           json_extract_string(obj, '$.performer.user_text') AS user_name,
           CASE WHEN json_type(obj, '$.performer.user_is_bot') = 'BOOLEAN'
                THEN CAST(json_extract(obj, '$.performer.user_is_bot') AS BOOLEAN) END AS is_bot,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ')) END AS created_at
    FROM fields
),
events AS (
    SELECT *, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS event_hour,
           CASE WHEN user_id IS NULL THEN 'no_user' WHEN page_id IS NULL THEN 'no_page_id'
                WHEN created_at IS NULL THEN 'bad_time' END AS reason
    FROM rows
),
resolved AS (
    SELECT * FROM events WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY msg_time DESC, topic_partition DESC, msg_offset DESC) = 1
),
windowed AS (
    SELECT event_hour - to_hours(i) AS time_start, event_hour - to_hours(i) + INTERVAL 6 HOUR AS time_end, resolved.*
    FROM resolved, range(6) t(i)
),
top_windows AS (
    SELECT time_start, time_end, user_id, user_name, count(*) AS page_count,
           coalesce(list(title ORDER BY created_at, page_id) FILTER (WHERE title IS NOT NULL), []::VARCHAR[]) AS page_titles
    FROM windowed GROUP BY time_start, time_end, user_id, user_name
    QUALIFY row_number() OVER (PARTITION BY time_start ORDER BY count(*) DESC, user_id, user_name NULLS FIRST) <= 20
)
SELECT 'domain_hourly_stats' AS report, event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain,
       CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS user_name, count(*) AS page_count,
       CAST(NULL AS VARCHAR[]) AS page_titles
FROM resolved WHERE domain IS NOT NULL GROUP BY event_hour, domain
UNION ALL
SELECT 'bot_creation_stats', time_start, time_end, domain, NULL, NULL, count(*), NULL
FROM windowed WHERE is_bot AND domain IS NOT NULL GROUP BY time_start, time_end, domain
UNION ALL
SELECT 'top_users', time_start, time_end, NULL, user_id, user_name, page_count, page_titles FROM top_windows
