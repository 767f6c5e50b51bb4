WITH lags AS (
    SELECT *, unnest(generate_series(-30, 30))::INT AS lag_days
    FROM (VALUES
        ('total_volume', 'volatility_pct'), ('price_range', 'trade_count'),
        ('spread_pct', 'total_volume'), ('daily_return', 'total_volume')
    ) AS pairs(x_name, y_name)
), shifted AS (
    SELECT b.symbol, x_name, y_name, lag_days, b.n, a.x, if(a.x IS NULL, NULL, b.x) AS y
    FROM lags
    JOIN complete_day_values AS b ON b.name = y_name AND b.n >= 2
    LEFT JOIN complete_day_values AS a
        ON a.symbol = b.symbol AND a.name = x_name AND a.t = b.t + lag_days
)
SELECT symbol, x_name, y_name, lag_days, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    1.96 / sqrt(n) AS band
FROM shifted
GROUP BY symbol, x_name, y_name, lag_days, n
