WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY epoch_seconds) - 1 AS place
    FROM load_live_bars
)
SELECT symbol, place // 50 + 1 AS batch_id, (place % 50 + 1)::INT AS position,
    bar_time, human_time, total_volume, max_price, open_price
FROM numbered
QUALIFY count(*) OVER (PARTITION BY symbol, batch_id) = 50
