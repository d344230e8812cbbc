SELECT station_id, obs_date, element, change_id, issued_at, data_value, data_value IS NULL AS removed
FROM latest_changes
