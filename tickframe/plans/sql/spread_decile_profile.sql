WITH days AS (
    SELECT symbol, total_volume, spread_pct,
        quantile_cont(spread_pct, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
            OVER (PARTITION BY symbol) AS edges
    FROM daily_bars JOIN volatility_conditions USING (symbol, bar_date)
    WHERE spread_pct IS NOT NULL
), binned AS (
    SELECT *, len(list_filter(edges, lambda e: spread_pct - e > 1e-9 * abs(e)))::INT AS spread_bin
    FROM days
)
SELECT symbol, spread_bin, count(*) AS day_count,
    avg(spread_pct) AS mean_spread_pct, avg(total_volume) AS mean_volume
FROM binned
GROUP BY symbol, spread_bin
