-- Hours from 2026-03-02 to 2026-03-15 UTC that differ from the same hour of the other days by over 5 spreads.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST) = 1
),
hours AS (SELECT i, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS event_hour FROM range(336) t(i)),
counts AS (
    SELECT d.domain, h.i, h.event_hour, count(r.page_id) AS page_count
    FROM (SELECT DISTINCT domain FROM resolved WHERE domain IS NOT NULL) d CROSS JOIN hours h
    LEFT JOIN resolved r ON r.domain = d.domain AND r.event_hour = h.event_hour
    GROUP BY ALL
),
usual AS (
    SELECT a.domain, a.event_hour, a.page_count, list(b.page_count) AS others, CAST(median(b.page_count) AS BIGINT) AS usual_count
    FROM counts a JOIN counts b ON a.domain = b.domain AND a.i % 24 = b.i % 24 AND a.i <> b.i
    GROUP BY ALL
),
judged AS (
    SELECT domain, event_hour, page_count, usual_count,
           CAST(list_median(list_transform(others, lambda n: abs(n - usual_count))) AS BIGINT) AS spread
    FROM usual
)
SELECT * FROM judged WHERE abs(page_count - usual_count) > 5 * greatest(spread, 1)
