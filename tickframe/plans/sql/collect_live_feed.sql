WITH RECURSIVE instants AS (
    SELECT symbol, received_at, min(arrival) AS arrival, arg_min(price, arrival) AS price
    FROM arrived_trades
    GROUP BY symbol, received_at
), successors AS MATERIALIZED (
    SELECT earlier.arrival AS opener, earlier.price AS open_price, later.*
    FROM instants AS earlier
    ASOF JOIN instants AS later ON later.symbol = earlier.symbol
        AND earlier.received_at + INTERVAL 60 SECOND <= later.received_at
), bars AS (
    SELECT symbol, 0::BIGINT AS opener, arrival AS closer, received_at AS closed_at,
        price AS open_price
    FROM instants
    WHERE arrival = 1
    UNION ALL
    SELECT bars.symbol, closer, arrival, received_at, successors.open_price
    FROM bars JOIN successors ON successors.symbol = bars.symbol AND successors.opener = closer
)
SELECT bars.symbol, closed_at,
    epoch_us(closed_at) / 1e6 AS epoch_seconds,
    strftime(closed_at, '%Y-%m-%d %H:%M:%S') AS human_time,
    sum(volume) AS volume_sum,
    greatest(max(price), 0) AS max_price,
    open_price
FROM arrived_trades AS trade
ASOF JOIN bars ON bars.symbol = trade.symbol AND trade.arrival <= bars.closer
GROUP BY bars.symbol, closed_at, open_price
