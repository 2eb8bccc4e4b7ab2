-- Report rows that change when every hour and window of an ok run is recomputed from all rows.
WITH before AS (
    WITH runs AS (
        SELECT run_id, kind, started_at, to_timestamp(floor(epoch(as_of) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
        FROM refresh_runs WHERE status = 'ok'
    ),
    first_arrival AS (SELECT event_hour, min(ingested_at) AS fa FROM page_creates GROUP BY event_hour),
    seen AS (
        SELECT r.*, coalesce((SELECT min(f.fa) FROM first_arrival f
                              WHERE f.event_hour >= r.time_start AND f.event_hour < r.time_start + INTERVAL 6 HOUR)
                             <= r.started_at, false) AS saw_rows
        FROM runs r
    ),
    executed AS (
        SELECT s.* FROM seen s
        WHERE s.kind <> 'startup' OR NOT EXISTS (
            SELECT 1 FROM seen e
            WHERE e.time_start = s.time_start AND e.saw_rows
              AND (e.started_at < s.started_at OR (e.started_at = s.started_at AND e.run_id < s.run_id)))
    ),
    hour_cut AS (
        SELECT e.time_start + to_hours(i) AS event_hour, max(e.started_at) AS cutoff
        FROM executed e, range(6) t(i) GROUP BY 1
    ),
    window_cut AS (
        SELECT time_start, time_start + INTERVAL 6 HOUR AS time_end, max(started_at) AS cutoff FROM executed GROUP BY 1
    ),
    hour_rows AS (
        SELECT p.* FROM page_creates p JOIN hour_cut c USING (event_hour) WHERE p.ingested_at <= c.cutoff
        QUALIFY row_number() OVER (PARTITION BY p.event_hour, p.created_at, p.page_id
                                   ORDER BY p.ingest_batch DESC, p.event_id DESC NULLS LAST, p.domain DESC NULLS LAST) = 1
    ),
    window_rows AS (
        SELECT w.time_start, w.time_end, p.* FROM page_creates p
        JOIN window_cut w ON p.event_hour >= w.time_start AND p.event_hour < w.time_end AND p.ingested_at <= w.cutoff
        QUALIFY row_number() OVER (PARTITION BY w.time_start, p.event_hour, p.created_at, p.page_id
                                   ORDER BY p.ingest_batch DESC, p.event_id DESC NULLS LAST, p.domain DESC NULLS LAST,
                                            p.is_bot DESC NULLS LAST, p.user_id DESC NULLS LAST,
                                            p.user_name DESC NULLS LAST, p.title DESC NULLS LAST) = 1
    ),
    top_windows AS (
        SELECT time_start, time_end, user_id, user_name, count(*) AS page_count,
               coalesce(list(title ORDER BY created_at, page_id) FILTER (WHERE title IS NOT NULL), []::VARCHAR[]) AS page_titles
        FROM window_rows
        GROUP BY time_start, time_end, user_id, user_name
        QUALIFY row_number() OVER (PARTITION BY time_start ORDER BY count(*) DESC, user_id, user_name NULLS FIRST) <= 20
    )
    SELECT 'domain_hourly_stats' AS report, event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain,
           CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS user_name, count(*) AS page_count,
           CAST(NULL AS VARCHAR[]) AS page_titles
    FROM hour_rows WHERE domain IS NOT NULL GROUP BY event_hour, domain
    UNION ALL
    SELECT 'bot_creation_stats', time_start, time_end, domain, NULL, NULL, count(*), NULL
    FROM window_rows WHERE is_bot AND domain IS NOT NULL GROUP BY time_start, time_end, domain
    UNION ALL
    SELECT 'top_users', time_start, time_end, NULL, user_id, user_name, page_count, page_titles FROM top_windows
),
starts AS (
    SELECT DISTINCT to_timestamp(floor(epoch(as_of) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
    FROM refresh_runs WHERE status = 'ok'
),
resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST,
                                        is_bot DESC NULLS LAST, user_id DESC NULLS LAST,
                                        user_name DESC NULLS LAST, title DESC NULLS LAST) = 1
),
windowed AS (
    SELECT time_start, time_start + INTERVAL 6 HOUR AS time_end, r.*
    FROM starts JOIN resolved r ON event_hour >= time_start AND event_hour < time_start + INTERVAL 6 HOUR
),
after AS (
    SELECT 'domain_hourly_stats' AS report, event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain,
           CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS user_name,
           count(DISTINCT (created_at, page_id)) AS page_count, CAST(NULL AS VARCHAR[]) AS page_titles
    FROM windowed WHERE domain IS NOT NULL GROUP BY event_hour, domain
    UNION ALL
    SELECT 'bot_creation_stats', time_start, time_end, domain, NULL, NULL, count(*), NULL
    FROM windowed WHERE is_bot AND domain IS NOT NULL GROUP BY time_start, time_end, domain
    UNION ALL
    SELECT 'top_users', time_start, time_end, NULL, user_id, user_name, count(*),
           coalesce(list(title ORDER BY created_at, page_id) FILTER (WHERE title IS NOT NULL), []::VARCHAR[])
    FROM windowed GROUP BY time_start, time_end, user_id, user_name
    QUALIFY row_number() OVER (PARTITION BY time_start ORDER BY count(*) DESC, user_id, user_name NULLS FIRST) <= 20
),
compared AS (
    SELECT report, time_start, time_end, domain, user_id, user_name,
           max(page_count) FILTER (WHERE NOT recomputed) AS old_count, max(page_count) FILTER (WHERE recomputed) AS new_count,
           any_value(page_titles) FILTER (WHERE NOT recomputed) AS old_titles,
           any_value(page_titles) FILTER (WHERE recomputed) AS new_titles
    FROM (SELECT *, false AS recomputed FROM before UNION ALL SELECT *, true FROM after) GROUP BY ALL
)
SELECT report, time_start, time_end, domain, user_id, user_name, old_count, new_count FROM compared
WHERE old_count IS DISTINCT FROM new_count OR old_titles IS DISTINCT FROM new_titles
