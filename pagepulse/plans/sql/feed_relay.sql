-- One message per valid data payload: the source line and the payload's UTF-8 bytes.
WITH data_lines AS (
    SELECT line_id, substr(line, 7) AS payload FROM feed_lines WHERE starts_with(line, 'data: ')
),
payloads AS (SELECT line_id, payload FROM data_lines WHERE json_valid(payload))
SELECT line_id, encode(payload) AS msg_value FROM payloads
