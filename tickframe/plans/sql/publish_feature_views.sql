SELECT *,
    make_timestamp(timestamp_min * 60000000) AS bar_time,
    hour(bar_time)::INT AS hour,
    dayofweek(bar_time)::INT AS day_of_week,
    month(bar_time)::INT AS month,
    lag(close_price, 1) OVER series AS close_price_lag_1,
    lag(close_price, 2) OVER series AS close_price_lag_2,
    lag(close_price, 3) OVER series AS close_price_lag_3,
    lag(close_price, 4) OVER series AS close_price_lag_4,
    lag(close_price, 5) OVER series AS close_price_lag_5
FROM finite_bars
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp_min)
