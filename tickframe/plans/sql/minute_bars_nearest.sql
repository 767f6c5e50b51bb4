SELECT symbol, nearest_min AS timestamp_min,
    first(price ORDER BY nanos, trade_id) AS open_price,
    last(price ORDER BY nanos, trade_id) AS close_price,
    max(price) AS max_price,
    min(price) AS min_price,
    sum(volume) AS total_volume,
    sum(price * volume) AS quote_volume,
    count(*) AS trade_count,
    max_price - min_price AS price_range,
    price_range / nullif(min_price, 0) * 100 AS volatility_pct
FROM timed_ticks
WHERE nanos IS NOT NULL
GROUP BY symbol, nearest_min
