WITH sides AS (
    SELECT layout, f[1] AS station_id, year, count(*) AS readings, sum(number) / count(*) / 10 AS avg_temp
    FROM tmax_readings GROUP BY ALL
)
SELECT station_id, year,
    coalesce(s.readings, 0) AS readings_from_stations, coalesce(y.readings, 0) AS readings_from_years,
    s.avg_temp AS avg_temp_from_stations, y.avg_temp AS avg_temp_from_years,
    CASE WHEN y.readings IS NULL THEN 'only_stations'
        WHEN s.readings IS NULL THEN 'only_years'
        WHEN abs(s.avg_temp - y.avg_temp) <= 0.05 THEN 'match'
        ELSE 'mismatch' END AS status
FROM (FROM sides WHERE layout = 'by_station') s
FULL JOIN (FROM sides WHERE layout = 'by_year') y USING (station_id, year)
