SELECT symbol, month(bar_date)::INT AS month,
    count(daily_return) AS return_count,
    avg(daily_return) AS mean_return,
    stddev_samp(daily_return) AS std_return
FROM daily_bars
GROUP BY ALL
