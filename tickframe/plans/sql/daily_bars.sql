WITH dated AS (
    SELECT *, bar_time::DATE AS bar_date FROM analysis_bars
), calendar AS (
    SELECT symbol,
        unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS bar_date
    FROM dated
    GROUP BY symbol
), days AS (
    SELECT symbol, bar_date,
        arg_min(open_price, timestamp_min) AS open_price,
        arg_max(close_price, timestamp_min) AS close_price,
        max(max_price) AS max_price,
        min(min_price) AS min_price,
        coalesce(sum(total_volume), 0) AS total_volume,
        coalesce(sum(quote_volume), 0) AS quote_volume,
        coalesce(sum(trade_count), 0)::BIGINT AS trade_count,
        avg(price_range) AS price_range,
        avg(volatility_pct) AS volatility_pct
    FROM calendar LEFT JOIN dated USING (symbol, bar_date)
    GROUP BY symbol, bar_date
), carried AS (
    SELECT *,
        last_value(close_price IGNORE NULLS) OVER series AS latest,
        lag(close_price) OVER series AS previous
    FROM days
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT * EXCLUDE (latest, previous),
    (latest / nullif(lag(latest) OVER series, 0) - 1) * 100 AS daily_return,
    CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END AS log_return
FROM carried
WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
