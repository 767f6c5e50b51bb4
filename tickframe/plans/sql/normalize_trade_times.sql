SELECT symbol, trade_id,
    make_timestamp((timestamp_min * 60000000 + into_minute // 1000)::BIGINT) AS trade_ts,
    timestamp_min, nearest_min,
    strftime(trade_ts, '%Y-%m-%d %H:%M:%S') AS human_time
FROM timed_ticks
