-- Share of an hour's page creations that had arrived at each report run counting the hour.
WITH arrivals AS (
    SELECT event_hour, created_at, page_id, min(ingested_at) AS arrived_at FROM page_creates GROUP BY ALL
)
SELECT event_hour, d::INT AS run_delay, count(*) FILTER (WHERE arrived_at <= event_hour + to_hours(d)) AS arrived_count,
       count(*) AS final_count, count(*) FILTER (WHERE arrived_at <= event_hour + to_hours(d)) / count(*) AS arrived_share
FROM arrivals, range(2, 8) t(d) GROUP BY event_hour, d
