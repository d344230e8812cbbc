SELECT station_id, obs_date,
    max(data_value) FILTER (element = 'TMAX') / 10 AS tmax_c,
    max(data_value) FILTER (element = 'TMIN') / 10 AS tmin_c,
    max(data_value) FILTER (element = 'PRCP') / 10 AS prcp_mm,
    max(data_value) FILTER (element = 'SNOW') AS snow_mm,
    max(data_value) FILTER (element = 'SNWD') AS snow_depth_mm,
    tmax_c - tmin_c AS range_c
FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
GROUP BY station_id, obs_date
