WITH bins AS (
    SELECT symbol, series, min(x) AS low, (max(x) - min(x)) / 50 AS width,
        unnest(generate_series(1, 50))::INT AS bin_no
    FROM stacked_returns
    GROUP BY symbol, series
    HAVING min(x) < max(x)
)
SELECT symbol, series, bin_no,
    low + (bin_no - 1) * width AS bin_low,
    low + bin_no * width AS bin_high,
    count(*) FILTER (least(floor((x - low) / width + 1e-9) + 1, 50) = bin_no) AS day_count
FROM bins JOIN stacked_returns USING (symbol, series)
GROUP BY symbol, series, bin_no, low, width
