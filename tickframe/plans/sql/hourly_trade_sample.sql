WITH RECURSIVE samples AS (
    SELECT symbol, arrival, received_at, 1::BIGINT AS sample_no
    FROM arrived_trades
    WHERE arrival = 1
    UNION ALL
    SELECT symbol, min(later.arrival), min(later.received_at), sample_no + 1
    FROM samples JOIN arrived_trades AS later USING (symbol)
    WHERE later.received_at >= samples.received_at + INTERVAL 1 HOUR
    GROUP BY symbol, sample_no
)
SELECT symbol, message_id, position, received_at, price, volume, trade_time, sample_no
FROM samples JOIN arrived_trades USING (symbol, arrival, received_at)
