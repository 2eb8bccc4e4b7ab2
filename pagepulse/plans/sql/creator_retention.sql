-- Creators active per day since the day of their first page creation.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (
        PARTITION BY event_hour, created_at, page_id
        ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, user_id DESC, is_bot DESC NULLS LAST) = 1
),
people AS (
    SELECT user_id, created_at::DATE AS day FROM resolved
    WHERE user_id <> 0 AND user_id NOT IN (SELECT user_id FROM resolved WHERE is_bot)
),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM people GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, (day - cohort_date)::INT AS day_number, count(DISTINCT user_id) AS active_users, any_value(cohort_size) AS cohort_size
FROM people JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, day
