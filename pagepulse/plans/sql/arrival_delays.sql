-- Percentiles of the time from creation to first arrival, per six-hour window and site.
WITH events AS (
    SELECT event_hour, domain, floor((epoch_us(min(ingested_at)) - epoch_us(created_at)) / 1000)::BIGINT AS delay
    FROM page_creates WHERE domain IS NOT NULL GROUP BY event_hour, created_at, page_id, domain
),
windows AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS time_start FROM range(331) t(i)),
sorted AS (
    SELECT time_start, domain, list(delay ORDER BY delay) AS d, count(*) AS n
    FROM windows JOIN events ON event_hour >= time_start AND event_hour < time_start + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT time_start, time_start + INTERVAL 6 HOUR AS time_end, domain, n AS event_count,
       d[(50 * n + 99) // 100] AS p50_ms, d[(95 * n + 99) // 100] AS p95_ms, d[(99 * n + 99) // 100] AS p99_ms
FROM sorted
