SELECT symbol, floor(trade_time / 60000)::BIGINT AS timestamp_min,
    first(price ORDER BY trade_time, arrival) AS open_price,
    last(price ORDER BY trade_time, arrival) AS close_price,
    max(price) AS max_price,
    min(price) AS min_price,
    sum(volume) AS total_volume,
    sum(price * volume) AS quote_volume,
    count(*) AS trade_count,
    max_price - min_price AS price_range,
    price_range / nullif(min_price, 0) * 100 AS volatility_pct
FROM arrived_trades
WHERE trade_time::HUGEINT * 1000 >= epoch_us(received_at - INTERVAL 120 SECOND)
GROUP BY symbol, timestamp_min
