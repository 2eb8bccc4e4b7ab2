-- Per bot-stats or top-users request: the last executed run of its window finished by the request, and the data's age.
WITH runs AS (
    SELECT run_id, kind, started_at, finished_at, to_timestamp(floor(epoch(as_of) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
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
reqs AS (
    SELECT request_id, endpoint, requested_at,
           to_timestamp(floor(epoch(requested_at) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
    FROM api_requests WHERE endpoint IN ('/category-a/bot-creation-stats', '/category-a/top-users')
),
picked AS (
    SELECT q.request_id, e.run_id, e.started_at
    FROM reqs q JOIN executed e ON e.time_start = q.time_start AND e.finished_at <= q.requested_at
    QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY e.started_at DESC, e.run_id DESC) = 1
)
SELECT q.request_id, q.endpoint, q.time_start, q.time_start + INTERVAL 6 HOUR AS time_end,
       p.run_id AS served_run_id, p.started_at AS served_started_at,
       epoch_us(q.requested_at) - epoch_us(p.started_at) AS age_micros
FROM reqs q LEFT JOIN picked p USING (request_id)
