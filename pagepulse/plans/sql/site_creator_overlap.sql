-- Pairs of sites with common creators, told apart by user name.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, user_name DESC NULLS LAST, domain DESC NULLS LAST, is_bot DESC NULLS LAST) = 1
),
members AS (
    SELECT DISTINCT user_name, domain FROM resolved
    WHERE domain IS NOT NULL AND user_name <> ''
      AND user_name NOT IN (SELECT user_name FROM resolved WHERE is_bot AND user_name IS NOT NULL)
),
sizes AS (SELECT domain, count(*) AS n FROM members GROUP BY domain),
pairs AS (
    SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_creators
    FROM members a JOIN members b ON a.user_name = b.user_name AND a.domain < b.domain GROUP BY ALL
)
SELECT domain_a, domain_b, shared_creators, x.n + y.n - shared_creators AS either_creators,
       shared_creators / (x.n + y.n - shared_creators) AS overlap
FROM pairs JOIN sizes x ON x.domain = domain_a JOIN sizes y ON y.domain = domain_b
