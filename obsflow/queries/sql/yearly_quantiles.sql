SELECT year, count(*) AS days, min(temp_c) AS lowest,
    quantile_cont(temp_c, 0.05) AS p05, quantile_cont(temp_c, 0.5) AS p50, quantile_cont(temp_c, 0.95) AS p95,
    max(temp_c) AS highest, stddev_samp(temp_c) AS std_dev
FROM daily_tmax GROUP BY year
