SELECT element ->> 's' AS symbol, message_id, position, received_at,
    coalesce((element ->> 'p')::DOUBLE, 0) AS price,
    coalesce((element ->> 'v')::DOUBLE, 0) AS volume,
    (element ->> 't')::BIGINT AS trade_time,
    (element -> 'c')::VARCHAR[] AS conditions
FROM feed_elements
