SELECT symbol, year(bar_date)::INT AS year,
    avg(daily_return) FILTER (month(bar_date) = 1) AS month_01,
    avg(daily_return) FILTER (month(bar_date) = 2) AS month_02,
    avg(daily_return) FILTER (month(bar_date) = 3) AS month_03,
    avg(daily_return) FILTER (month(bar_date) = 4) AS month_04,
    avg(daily_return) FILTER (month(bar_date) = 5) AS month_05,
    avg(daily_return) FILTER (month(bar_date) = 6) AS month_06,
    avg(daily_return) FILTER (month(bar_date) = 7) AS month_07,
    avg(daily_return) FILTER (month(bar_date) = 8) AS month_08,
    avg(daily_return) FILTER (month(bar_date) = 9) AS month_09,
    avg(daily_return) FILTER (month(bar_date) = 10) AS month_10,
    avg(daily_return) FILTER (month(bar_date) = 11) AS month_11,
    avg(daily_return) FILTER (month(bar_date) = 12) AS month_12
FROM daily_bars
WHERE daily_return IS NOT NULL
GROUP BY ALL
