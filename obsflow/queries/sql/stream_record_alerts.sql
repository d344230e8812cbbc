WITH records AS (SELECT station_id, month, max(temp_c) AS record_c FROM daily_tmax GROUP BY ALL HAVING count(*) >= 20)
SELECT change_id, c.station_id, obs_date, data_value / 10 AS temp_c, record_c
FROM usable_changes c JOIN records r ON r.station_id = c.station_id AND r.month = month(obs_date)
WHERE element = 'TMAX' AND temp_c > record_c
