WITH strongest AS (
    SELECT symbol, x_name, y_name, lag_days, correlation
    FROM cross_correlation
    QUALIFY abs(correlation)
        >= max(abs(correlation)) OVER (PARTITION BY symbol, x_name, y_name) - 1e-9
)
SELECT * FROM strongest
QUALIFY lag_days = min(lag_days) OVER (PARTITION BY symbol, x_name, y_name)
