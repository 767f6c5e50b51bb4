WITH fields AS (
    SELECT file_path, line_no,
        regexp_extract(file_path, '(?:^|/)([A-Z0-9]+)-trades-[^/]*\.csv$', 1) AS symbol,
        list_transform(string_split(line_text, ','), lambda text: trim(text, ' ')) AS f
    FROM tick_lines
    WHERE line_text <> ''
), checked AS (
    SELECT *, len(f) = 7 AND f[1] <> '' AND list_bool_and(list_transform(f, lambda text, i: CASE
        WHEN text = '' THEN true
        WHEN i IN (1, 5) THEN regexp_full_match(text, '[+-]?[0-9]+')
            AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN i < 5 THEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        ELSE lower(text) IN ('true', 'false')
    END)) AS is_valid
    FROM fields
    WHERE symbol <> ''
)
SELECT file_path, line_no, symbol, is_valid,
    if(is_valid, try_cast(f[1] AS BIGINT), NULL) AS trade_id,
    if(is_valid, try_cast(f[2] AS DOUBLE), NULL) AS price,
    if(is_valid, try_cast(f[3] AS DOUBLE), NULL) AS volume,
    if(is_valid, try_cast(f[4] AS DOUBLE), NULL) AS quote_volume,
    if(is_valid, try_cast(f[5] AS BIGINT), NULL) AS trade_time,
    if(is_valid, try_cast(f[6] AS BOOLEAN), NULL) AS is_buyer_maker,
    if(is_valid, try_cast(f[7] AS BOOLEAN), NULL) AS is_best_match
FROM checked
