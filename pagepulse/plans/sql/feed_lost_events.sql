-- Feed events none of whose transmissions had a whole payload.
WITH numbered AS (
    SELECT *, sum((line = '')::INT) OVER (PARTITION BY connection_id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS block
    FROM feed_lines
),
blocks AS (
    SELECT connection_id, block, min(line_id) AS first_line_id, max(received_at) AS received_at,
           arg_max(substr(line, 5), line_id) FILTER (WHERE starts_with(line, 'id: ')) AS event_position,
           bool_or(starts_with(line, 'data: ') AND json_valid(substr(line, 7))) AS whole
    FROM numbered WHERE line <> '' GROUP BY connection_id, block
)
SELECT event_position, count(*) AS attempts, min(first_line_id) AS first_line_id, max(received_at) AS last_received_at
FROM blocks WHERE event_position IS NOT NULL GROUP BY event_position HAVING NOT bool_or(whole)
