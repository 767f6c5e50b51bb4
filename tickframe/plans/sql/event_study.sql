WITH means AS (
    SELECT symbol, day_offset, count(daily_return) AS event_count, avg(daily_return) AS mean_return
    FROM event_windows
    GROUP BY symbol, day_offset
)
SELECT *,
    if(mean_return IS NULL, NULL, product(1 + mean_return / 100) OVER curve - 1)
        AS cumulative_return
FROM means
WINDOW curve AS (PARTITION BY symbol ORDER BY day_offset)
