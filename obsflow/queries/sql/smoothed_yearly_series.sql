WITH finite AS (SELECT * FROM year_series WHERE isfinite(avg_temp))
SELECT year, avg_temp,
    avg_temp - (SELECT o.avg_temp FROM finite o WHERE o.year = s.year - 1) AS change,
    (SELECT avg(o.avg_temp) FROM finite o WHERE abs(o.year - s.year) <= 5) AS smoothed,
    (SELECT CAST(count(*) AS INT) FROM finite o WHERE abs(o.year - s.year) <= 5) AS years_in_window,
    (SELECT CAST(count(*) + 1 AS INT) FROM finite o WHERE o.avg_temp > s.avg_temp) AS warmth_rank
FROM finite s
