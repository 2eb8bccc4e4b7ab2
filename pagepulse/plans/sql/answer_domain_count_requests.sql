-- Every domain-count request with a domain: resolved rows of that domain exactly as typed.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, domain DESC NULLS LAST, title DESC NULLS LAST,
                 user_id DESC NULLS LAST, user_name DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
counts AS (SELECT domain, count(*) AS page_count FROM resolved WHERE domain IS NOT NULL GROUP BY domain)
SELECT r.request_id, r.domain, coalesce(c.page_count, 0) AS page_count
FROM api_requests r LEFT JOIN counts c ON r.domain = c.domain
WHERE r.endpoint = '/category-b/domain-count' AND r.domain IS NOT NULL
