WITH histories AS (
    SELECT symbol, bar_date, close_price,
        coalesce(close_price - lag(close_price) OVER series, 0) AS move,
        list(close_price) FILTER (close_price IS NOT NULL) OVER series AS closes
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
), lines AS (
    SELECT * EXCLUDE (closes),
        list_reduce(closes, lambda level, x: level + 2 / 13 * (x - level))
            - list_reduce(closes, lambda level, x: level + 2 / 27 * (x - level)) AS macd
    FROM histories
), framed AS (
    SELECT symbol, bar_date, macd,
        CASE WHEN count(*) OVER last_14 = 14
            THEN 100 * sum(greatest(move, 0)) OVER last_14 / nullif(sum(abs(move)) OVER last_14, 0)
        END AS rsi,
        list(macd) FILTER (close_price IS NOT NULL) OVER series AS macds
    FROM lines
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date), last_14 AS (series ROWS 13 PRECEDING)
)
SELECT symbol, bar_date, rsi, macd,
    list_reduce(macds, lambda level, x: level + 2 / 10 * (x - level)) AS macd_signal,
    macd - macd_signal AS macd_hist
FROM framed
