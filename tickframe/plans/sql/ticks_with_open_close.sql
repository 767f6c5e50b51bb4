SELECT symbol, trade_id, timestamp_min, price,
    row_number() OVER forwards AS rank_first,
    row_number() OVER backwards AS rank_last,
    first_value(price) OVER forwards AS open_price,
    first_value(price) OVER backwards AS close_price
FROM timed_ticks
WHERE nanos IS NOT NULL
WINDOW forwards AS (PARTITION BY symbol, timestamp_min ORDER BY nanos, trade_id),
    backwards AS (PARTITION BY symbol, timestamp_min ORDER BY nanos DESC, trade_id DESC)
