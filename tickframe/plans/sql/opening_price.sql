SELECT element ->> 's' AS symbol, (element ->> 'p')::DOUBLE AS opening_price,
    message_id, position, received_at
FROM feed_elements
WHERE symbol IS NOT NULL AND opening_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY received_at, message_id, position) = 1
