-- Ticks with their exact time in nanoseconds and both of its minute numbers.
WITH exact AS (
    SELECT symbol, trade_id,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(volume), volume, NULL) AS volume,
        greatest(length(abs(trade_time::HUGEINT)::VARCHAR), 13) AS digits,
        trade_time::HUGEINT * (10 ** (19 - digits))::HUGEINT AS nanos,
        (nanos % 60000000000 + 60000000000) % 60000000000 AS into_minute,
        ((nanos - into_minute) // 60000000000)::BIGINT AS timestamp_min
    FROM trades
)
SELECT *,
    timestamp_min + CASE
        WHEN into_minute = 30000000000 THEN abs(timestamp_min % 2)
        ELSE (into_minute > 30000000000)::INT
    END AS nearest_min
FROM exact
