-- The bars of the analysis range, with their start times.
SELECT *, make_timestamp(timestamp_min * 60000000) AS bar_time
FROM finite_bars
WHERE bar_time BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2025-03-06'
