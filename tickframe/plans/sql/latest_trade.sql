SELECT * EXCLUDE (arrival), strftime(epoch_ms(trade_time), '%Y-%m-%d %H:%M:%S') AS human_time
FROM arrived_trades
QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol)
