SELECT station_id, obs_date, element, data_value, reports FROM daily
