WITH pairs AS (
    SELECT symbol, daily_return AS x,
        abs(lead(daily_return IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date)) AS move
    FROM daily_bars
)
SELECT symbol,
    count(move) FILTER (x > 0) AS up_days,
    count(move) FILTER (x < 0) AS down_days,
    avg(move) FILTER (x > 0) * sqrt(252) AS after_up,
    avg(move) FILTER (x < 0) * sqrt(252) AS after_down
FROM pairs
GROUP BY symbol
