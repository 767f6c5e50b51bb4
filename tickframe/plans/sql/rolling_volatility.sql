SELECT symbol, bar_date,
    if(count(daily_return) OVER last_7 = 7,
        stddev_samp(daily_return) OVER last_7 * sqrt(365), NULL) AS volatility_7d,
    if(count(daily_return) OVER last_30 = 30,
        stddev_samp(daily_return) OVER last_30 * sqrt(365), NULL) AS volatility_30d,
    if(count(daily_return) OVER last_90 = 90,
        stddev_samp(daily_return) OVER last_90 * sqrt(365), NULL) AS volatility_90d
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING),
    last_90 AS (series ROWS 89 PRECEDING)
