-- The twenty pairs of successive title words that most pages of each six-hour window have.
WITH resolved AS (
    SELECT * FROM page_creates
    QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id
                               ORDER BY ingest_batch DESC, event_id DESC NULLS LAST, title DESC NULLS LAST) = 1
),
words AS (
    SELECT event_hour, created_at, page_id,
           list_filter(string_split(regexp_replace(nfc_normalize(lower(title)), '^[^:]*:', ''), '_'), lambda w: w <> '') AS w
    FROM resolved WHERE title IS NOT NULL
),
phrases AS (
    SELECT event_hour, created_at, page_id, unnest(list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase
    FROM words
),
windows AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(i) AS time_start FROM range(331) t(i)),
counts AS (
    SELECT time_start, phrase, count(*) AS page_count
    FROM windows JOIN phrases ON event_hour >= time_start AND event_hour < time_start + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT time_start, time_start + INTERVAL 6 HOUR AS time_end,
       CAST(row_number() OVER (PARTITION BY time_start ORDER BY page_count DESC, phrase) AS INT) AS phrase_rank, phrase, page_count
FROM counts QUALIFY phrase_rank <= 20
