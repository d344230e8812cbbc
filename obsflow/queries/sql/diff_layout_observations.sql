WITH by_station AS (
    SELECT station_id, obs_date, element, max(data_value) AS data_value
    FROM valid_lines WHERE layout = 'by_station' AND q_flag IS NULL GROUP BY ALL
)
SELECT station_id, obs_date, element, y.data_value AS value_from_years, s.data_value AS value_from_stations,
    CASE WHEN s.data_value IS NULL THEN 'only_years'
        WHEN y.data_value IS NULL THEN 'only_stations'
        ELSE 'different_value' END AS difference
FROM daily y FULL JOIN by_station s USING (station_id, obs_date, element)
WHERE y.data_value IS DISTINCT FROM s.data_value
