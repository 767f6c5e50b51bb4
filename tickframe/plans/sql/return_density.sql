WITH grid AS (
    SELECT symbol, series, min(x) AS low, (max(x) - min(x)) / 199 AS step,
        stddev_samp(x) * pow(count(*), -0.2) AS h,
        unnest(generate_series(1, 200))::INT AS point_no
    FROM stacked_returns
    GROUP BY symbol, series
    HAVING min(x) < max(x)
)
SELECT symbol, series, point_no,
    low + (point_no - 1) * step AS grid_value,
    avg(exp(-pow((low + (point_no - 1) * step - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN stacked_returns USING (symbol, series)
GROUP BY symbol, series, point_no, low, step, h
