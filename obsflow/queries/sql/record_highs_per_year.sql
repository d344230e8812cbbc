WITH days AS (
    SELECT year, tenths, count(*) OVER past AS n, max(tenths) OVER past AS high, min(tenths) OVER past AS low
    FROM daily_tmax
    WINDOW past AS (
        PARTITION BY station_id, month, day(obs_date) ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT year, count(*) AS eligible, count(*) FILTER (tenths > high) AS record_highs,
    count(*) FILTER (tenths < low) AS record_lows, sum(1 / (n + 1)) AS expected
FROM days WHERE n >= 3 GROUP BY year
