-- Stored bars with NaN and infinity as null.
SELECT symbol, timestamp_min,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(max_price), max_price, NULL) AS max_price,
    if(isfinite(min_price), min_price, NULL) AS min_price,
    if(isfinite(total_volume), total_volume, NULL) AS total_volume,
    if(isfinite(quote_volume), quote_volume, NULL) AS quote_volume,
    trade_count,
    if(isfinite(price_range), price_range, NULL) AS price_range,
    if(isfinite(volatility_pct), volatility_pct, NULL) AS volatility_pct
FROM stored_bars
