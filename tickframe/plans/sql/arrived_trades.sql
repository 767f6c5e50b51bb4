-- The feed's trades that name a symbol, numbered per symbol in order of arrival.
SELECT *,
    row_number() OVER (PARTITION BY symbol ORDER BY received_at, message_id, position) AS arrival
FROM decode_feed_trades
WHERE symbol IS NOT NULL
