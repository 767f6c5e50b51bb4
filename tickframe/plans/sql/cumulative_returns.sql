SELECT symbol, bar_date, daily_return,
    if(daily_return IS NULL, NULL, product(1 + daily_return / 100) OVER series - 1)
        AS cumulative_return
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
