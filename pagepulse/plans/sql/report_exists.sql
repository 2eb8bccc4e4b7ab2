-- Per run: is its window stored after storing the windows of every ok hourly run?
WITH hours AS (SELECT DISTINCT event_hour FROM page_creates),
runs AS (
    SELECT run_id, kind, status, to_timestamp(floor(epoch(as_of) / 3600) * 3600) - INTERVAL 7 HOUR AS time_start
    FROM refresh_runs
),
stored_windows AS (
    SELECT DISTINCT r.time_start FROM runs r
    WHERE r.kind = 'hourly' AND r.status = 'ok'
      AND EXISTS (SELECT 1 FROM hours h WHERE h.event_hour >= r.time_start AND h.event_hour < r.time_start + INTERVAL 6 HOUR)
)
SELECT run_id, time_start, time_start + INTERVAL 6 HOUR AS time_end,
       time_start IN (SELECT time_start FROM stored_windows) AS stored
FROM runs
