SELECT symbol, epoch_seconds, human_time,
    if(isfinite(volume_sum), volume_sum, NULL) AS total_volume,
    if(isfinite(max_price), max_price, NULL) AS max_price,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    make_timestamp(round(epoch_seconds * 1e6)::BIGINT) AS bar_time
FROM live_bars
