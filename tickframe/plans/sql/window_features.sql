-- The model features of every full window of live bars.
WITH windows AS (
    SELECT symbol, batch_id,
        last(COLUMNS(['bar_time', 'human_time', 'total_volume', 'max_price', 'open_price'])
            ORDER BY position),
        list(open_price ORDER BY position) FILTER (open_price IS NOT NULL) AS opens
    FROM live_bar_windows
    GROUP BY symbol, batch_id
)
SELECT * EXCLUDE (opens),
    list_min(opens) AS min_price,
    if(len(opens) = 50, list_avg(opens), NULL) AS sma_50,
    list_reduce(opens, lambda level, x: level + 2 / 51 * (x - level)) AS ema_50,
    sma_50 AS bb_middle,
    sma_50 + 2 * list_stddev_samp(opens) AS bb_upper
FROM windows
