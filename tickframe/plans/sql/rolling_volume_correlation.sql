WITH points AS (
    SELECT symbol, bar_date, total_volume AS x, volatility_pct AS y FROM daily_bars
)
SELECT symbol, bar_date,
    if(count(y) OVER last_30 = 30
            AND min(x) OVER last_30 < max(x) OVER last_30
            AND min(y) OVER last_30 < max(y) OVER last_30,
        corr(x, y) OVER last_30, NULL) AS corr_30d,
    if(count(y) OVER last_90 = 90
            AND min(x) OVER last_90 < max(x) OVER last_90
            AND min(y) OVER last_90 < max(y) OVER last_90,
        corr(x, y) OVER last_90, NULL) AS corr_90d,
    if(count(y) OVER last_180 = 180
            AND min(x) OVER last_180 < max(x) OVER last_180
            AND min(y) OVER last_180 < max(y) OVER last_180,
        corr(x, y) OVER last_180, NULL) AS corr_180d
FROM points
WINDOW series AS (PARTITION BY symbol ORDER BY bar_date),
    last_30 AS (series ROWS 29 PRECEDING),
    last_90 AS (series ROWS 89 PRECEDING),
    last_180 AS (series ROWS 179 PRECEDING)
