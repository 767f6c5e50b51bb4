WITH flows AS (
    SELECT symbol, bar_date, total_volume,
        row_number() OVER series AS row_no,
        total_volume * sign(close_price - lag(close_price) OVER series) AS flow
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
), balances AS (
    SELECT symbol, bar_date,
        if(row_no < 5, NULL, total_volume / nullif(avg(total_volume) OVER last_5, 0))
            AS volume_ratio_5,
        if(row_no < 10, NULL, total_volume / nullif(avg(total_volume) OVER last_10, 0))
            AS volume_ratio_10,
        if(row_no < 20, NULL, total_volume / nullif(avg(total_volume) OVER last_20, 0))
            AS volume_ratio_20,
        if(flow IS NULL, NULL, sum(flow) OVER series) AS obv
    FROM flows
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date),
        last_5 AS (series ROWS 4 PRECEDING),
        last_10 AS (series ROWS 9 PRECEDING),
        last_20 AS (series ROWS 19 PRECEDING)
)
SELECT *, obv / nullif(max(obv) OVER (PARTITION BY symbol), 0) AS obv_normalized
FROM balances
