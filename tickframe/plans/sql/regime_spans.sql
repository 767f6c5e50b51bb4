WITH islands AS (
    SELECT *,
        bar_date - (row_number() OVER (PARTITION BY symbol, regime ORDER BY bar_date))::INT
            AS island
    FROM trend_regimes
    WHERE regime <> 'neutral'
)
SELECT symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, regime, count(*) AS day_count
FROM islands
GROUP BY symbol, regime, island
HAVING day_count >= 2
