SELECT symbol, a.name AS x_name, b.name AS y_name, count(*) AS day_count,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM complete_day_values AS a JOIN complete_day_values AS b USING (symbol, t)
GROUP BY ALL
HAVING day_count >= 2
