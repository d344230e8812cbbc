SELECT station_id, obs_date, element, count(*) AS reports, count(DISTINCT data_value) AS distinct_values,
    min(data_value) AS min_value, max(data_value) AS max_value,
    coalesce(string_agg(DISTINCT s_flag, ',' ORDER BY s_flag), '') AS sources
FROM observations GROUP BY ALL HAVING count(*) > 1
