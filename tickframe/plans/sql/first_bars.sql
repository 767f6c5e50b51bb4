SELECT *, (row_number() OVER (ORDER BY timestamp_min, symbol))::INT AS row_no
FROM analysis_bars
QUALIFY row_no <= 1000
