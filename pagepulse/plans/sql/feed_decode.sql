-- Data lines of the feed whose payload is one JSON text.
WITH data_lines AS (
    SELECT line_id, substr(line, 7) AS payload FROM feed_lines WHERE starts_with(line, 'data: ')
),
payloads AS (SELECT line_id, payload FROM data_lines WHERE json_valid(payload))
SELECT line_id, payload FROM payloads
