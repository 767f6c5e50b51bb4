WITH sides AS (
    SELECT *, 'kept' AS side FROM finite_bars
    UNION ALL
    SELECT *, 'inserted' FROM minute_bars
)
SELECT symbol, timestamp_min,
    first(open_price ORDER BY side DESC) AS open_price,
    first(close_price ORDER BY side DESC) AS close_price,
    max(max_price) AS max_price,
    min(min_price) AS min_price,
    sum(total_volume) AS total_volume,
    sum(quote_volume) AS quote_volume,
    sum(trade_count)::BIGINT AS trade_count,
    if(count(*) = 1, max(price_range), max(max_price) - min(min_price)) AS price_range,
    if(count(*) = 1, max(volatility_pct),
        (max(max_price) - min(min_price)) / nullif(min(min_price), 0) * 100) AS volatility_pct,
    if(count(*) = 1, max(side), 'updated') AS merge_action
FROM sides
GROUP BY symbol, timestamp_min
