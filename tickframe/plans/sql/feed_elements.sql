-- The elements of the data arrays of all valid trade messages.
WITH messages AS (
    SELECT message_id, received_at, try_cast(payload AS JSON) AS message FROM feed_messages
), lists AS (
    SELECT message_id, received_at, json_extract(message, '$.data[*]') AS elements
    FROM messages
    WHERE json_extract_string(message, '$.type') = 'trade'
)
SELECT message_id, received_at,
    generate_subscripts(elements, 1)::INT AS position,
    unnest(elements) AS element
FROM lists
