SELECT symbol, bar_date, close_price,
    if(count(close_price) OVER last_50 = 50, avg(close_price) OVER last_50, NULL) AS sma_50,
    if(count(close_price) OVER last_200 = 200, avg(close_price) OVER last_200, NULL) AS sma_200,
    CASE
        WHEN sma_50 - sma_200 > 1e-12 * abs(sma_200) THEN 'bull'
        WHEN sma_200 - sma_50 > 1e-12 * abs(sma_200) THEN 'bear'
        ELSE 'neutral'
    END AS regime
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY bar_date),
    last_50 AS (series ROWS 49 PRECEDING),
    last_200 AS (series ROWS 199 PRECEDING)
