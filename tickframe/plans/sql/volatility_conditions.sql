SELECT symbol, bar_date,
    max_price - min_price AS spread,
    spread / nullif(close_price, 0) * 100 AS spread_pct,
    volatility_7d,
    CASE
        WHEN volatility_7d > quantile_cont(volatility_7d, 0.75) OVER series * (1 + 1e-9) THEN 'high'
        WHEN volatility_7d < quantile_cont(volatility_7d, 0.25) OVER series * (1 - 1e-9) THEN 'low'
        ELSE 'normal'
    END AS market_condition
FROM daily_bars JOIN rolling_volatility USING (symbol, bar_date)
WINDOW series AS (PARTITION BY symbol)
