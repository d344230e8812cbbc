SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY tenths DESC, obs_date, station_id) AS INT) AS place,
    station_id, obs_date, temp_c, station_name, country_name
FROM daily_tmax LEFT JOIN stations USING (station_id) LEFT JOIN countries ON country_code = left(station_id, 2)
QUALIFY place <= 10
