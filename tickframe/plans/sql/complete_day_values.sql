-- The ten market variables of each complete day, one per row; t numbers a symbol's n such days.
WITH variables AS (
    SELECT symbol, bar_date, close_price, total_volume, quote_volume,
        trade_count::DOUBLE AS trade_count, price_range, volatility_pct, daily_return,
        spread, spread_pct, volatility_7d
    FROM daily_bars JOIN volatility_conditions USING (symbol, bar_date)
), complete AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS t,
        count(*) OVER (PARTITION BY symbol) AS n
    FROM variables
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT * FROM complete UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (symbol, bar_date, t, n))))
