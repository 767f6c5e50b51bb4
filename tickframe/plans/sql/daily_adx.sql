WITH moves AS (
    SELECT symbol, bar_date,
        greatest(max_price - min_price, abs(max_price - lag(close_price) OVER series),
            abs(min_price - lag(close_price) OVER series)) AS true_range,
        max_price - lag(max_price) OVER series AS up,
        lag(min_price) OVER series - min_price AS down
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
), directions AS (
    SELECT symbol, bar_date, true_range,
        if(count(true_range) OVER last_14 = 14, avg(true_range) OVER last_14, NULL) AS atr,
        if(count(up) OVER last_14 = 14,
            100 * avg(greatest(up, 0)) OVER last_14 / nullif(atr, 0), NULL) AS plus_di,
        if(count(down) OVER last_14 = 14,
            100 * avg(greatest(down, 0)) OVER last_14 / nullif(atr, 0), NULL) AS minus_di,
        100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0) AS dx
    FROM moves
    WINDOW last_14 AS (PARTITION BY symbol ORDER BY bar_date ROWS 13 PRECEDING)
)
SELECT * EXCLUDE (dx), if(count(dx) OVER last_14 = 14, avg(dx) OVER last_14, NULL) AS adx
FROM directions
WINDOW last_14 AS (PARTITION BY symbol ORDER BY bar_date ROWS 13 PRECEDING)
