SELECT symbol, batch_id, 50 AS batch_size, * EXCLUDE (symbol, batch_id)
FROM window_features
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol)
