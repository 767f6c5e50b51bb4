SELECT symbol,
    count(*) AS rows_seen,
    count(*) // 50 AS processed_batches,
    count(*) % 50 AS waiting_rows,
    (SELECT max(bar_time) FROM live_bar_windows WHERE symbol = live_bars.symbol) AS last_bar_time
FROM live_bars
GROUP BY symbol
