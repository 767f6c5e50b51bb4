WITH points AS (
    SELECT symbol, market_condition,
        unnest(['total_volume', 'price_range', 'spread_pct']) AS x_name,
        unnest(['volatility_pct', 'trade_count', 'total_volume']) AS y_name,
        unnest([total_volume, price_range, spread_pct]) AS x,
        unnest([volatility_pct, trade_count, total_volume]) AS y
    FROM daily_bars JOIN volatility_conditions USING (symbol, bar_date)
)
SELECT symbol, x_name, y_name, market_condition, count(*) AS day_count,
    CASE WHEN max(x) - min(x) > 1e-9 * max(abs(x)) THEN regr_slope(y, x) END AS slope,
    avg(y) - slope * avg(x) AS intercept
FROM points
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY symbol, x_name, y_name, market_condition
HAVING day_count > 2
