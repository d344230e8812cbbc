SELECT station_id, obs_date, element, data_value, change_id FROM merged_daily
