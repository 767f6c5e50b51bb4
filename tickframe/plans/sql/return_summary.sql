WITH centred AS (
    SELECT symbol, daily_return AS x, x - avg(daily_return) OVER (PARTITION BY symbol) AS d
    FROM daily_bars
)
SELECT symbol,
    count(x) AS return_count,
    count(*) - count(x) AS missing_count,
    avg(x) AS mean_return,
    stddev_samp(x) AS std_return,
    min(x) AS min_return,
    quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q75,
    max(x) AS max_return,
    CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
    CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis
FROM centred
GROUP BY symbol
