SELECT station_id, obs_date, element, data_value, change_id
FROM (FROM daily UNION ALL BY NAME FROM usable_changes WHERE issued_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
QUALIFY data_value IS NOT NULL AND row_number() OVER (
    PARTITION BY station_id, obs_date, element ORDER BY issued_at DESC NULLS LAST, change_id DESC) = 1
