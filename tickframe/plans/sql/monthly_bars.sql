WITH dated AS (
    SELECT *, last_day(bar_time) AS month_end FROM analysis_bars
), calendar AS (
    SELECT symbol,
        last_day(unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 MONTH)))
            AS month_end
    FROM dated
    GROUP BY symbol
)
SELECT symbol, month_end,
    arg_min(open_price, timestamp_min) AS open_price,
    arg_max(close_price, timestamp_min) AS close_price,
    max(max_price) AS max_price,
    min(min_price) AS min_price,
    coalesce(sum(total_volume), 0) AS total_volume,
    coalesce(sum(quote_volume), 0) AS quote_volume,
    coalesce(sum(trade_count), 0)::BIGINT AS trade_count,
    avg(price_range) AS price_range,
    avg(volatility_pct) AS volatility_pct
FROM calendar LEFT JOIN dated USING (symbol, month_end)
GROUP BY symbol, month_end
