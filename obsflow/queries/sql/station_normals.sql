SELECT station_id, month, CAST(count(*) AS INT) AS years, min(year) AS first_year, max(year) AS last_year,
    avg(mean_c) AS normal_c, stddev_samp(mean_c) AS std_dev
FROM monthly_means GROUP BY ALL HAVING count(*) >= 3
