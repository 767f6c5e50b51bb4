SELECT symbol, bar_date,
    year(bar_date)::INT AS year,
    month(bar_date)::INT AS month,
    quarter(bar_date)::INT AS quarter,
    (isodow(bar_date) - 1)::INT AS day_of_week,
    (isodow(bar_date) > 5)::INT AS is_weekend,
    (month(bar_date + 1) <> month(bar_date))::INT AS is_month_end,
    (quarter(bar_date + 1) <> quarter(bar_date))::INT AS is_quarter_end,
    sin(2 * pi() * day_of_week / 7) AS day_sin,
    cos(2 * pi() * day_of_week / 7) AS day_cos,
    sin(2 * pi() * month(bar_date) / 12) AS month_sin,
    cos(2 * pi() * month(bar_date) / 12) AS month_cos
FROM daily_bars
