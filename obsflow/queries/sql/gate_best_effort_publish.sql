SELECT passed,
    CASE WHEN total > 0 THEN (SELECT count(*) FROM station_series) END AS rows_from_stations,
    CASE WHEN total > 0 THEN (SELECT count(*) FROM year_series) END AS rows_from_years,
    CAST(NULL AS VARCHAR) AS load_error
FROM verdict
