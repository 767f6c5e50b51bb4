SELECT symbol, (isodow(bar_date) - 1)::INT AS day_of_week,
    count(daily_return) AS return_count,
    avg(daily_return) AS mean_return,
    stddev_samp(daily_return) AS std_return,
    stddev_samp(daily_return) * sqrt(365) AS annual_volatility
FROM daily_bars
GROUP BY ALL
