-- The defined simple and log returns, one per row.
SELECT symbol, 'daily_return' AS series, daily_return AS x FROM daily_bars WHERE x IS NOT NULL
UNION ALL
SELECT symbol, 'log_return', log_return FROM daily_bars WHERE log_return IS NOT NULL
