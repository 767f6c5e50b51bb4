SELECT *,
    if(count(close_price) OVER last_50 = 50, avg(close_price) OVER last_50, NULL) AS bb_middle,
    bb_middle + 2 * stddev_samp(close_price) OVER last_50 AS bb_upper,
    bb_middle - 2 * stddev_samp(close_price) OVER last_50 AS bb_lower
FROM minute_bars
WINDOW last_50 AS (PARTITION BY symbol ORDER BY timestamp_min ROWS 49 PRECEDING)
