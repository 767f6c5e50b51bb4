SELECT symbol, event_date, (bar_date - event_date)::INT AS day_offset, bar_date, daily_return
FROM daily_bars
JOIN (SELECT DISTINCT event_date FROM market_events)
    ON bar_date BETWEEN event_date - 30 AND event_date + 30
QUALIFY count(*) OVER (PARTITION BY symbol, event_date) = 61
