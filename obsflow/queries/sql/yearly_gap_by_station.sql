WITH shares AS (
    SELECT layout, year, f[1] AS station_id, avg_temp_from_stations - avg_temp_from_years AS total_gap,
        (number / 10 - avg_temp_from_years) / count(*) OVER (PARTITION BY layout, year) AS pull
    FROM tmax_readings JOIN comparison USING (year)
    WHERE isfinite(abs_diff)
)
SELECT year, station_id, count(*) FILTER (layout = 'by_station') AS readings_from_stations,
    count(*) FILTER (layout = 'by_year') AS readings_from_years,
    sum(if(layout = 'by_station', pull, -pull)) AS contribution_c, total_gap
FROM shares GROUP BY ALL
