SELECT line.symbol, line.trade_id,
    count(*) AS line_count,
    count(DISTINCT line.file_path) AS file_count,
    count(trades.trade_id) > 0 AS is_stored,
    min(line.file_path) AS first_file
FROM parse_tick_lines AS line
JOIN list_new_files USING (file_path)
LEFT JOIN trades ON trades.symbol = line.symbol AND trades.trade_id = line.trade_id
WHERE is_valid
GROUP BY line.symbol, line.trade_id
HAVING line_count > 1 OR is_stored
