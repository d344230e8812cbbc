SELECT year, s.avg_temp AS avg_temp_from_stations, y.avg_temp AS avg_temp_from_years,
    CASE WHEN s.avg_temp IS NULL OR y.avg_temp IS NULL THEN 'waiting'
        WHEN abs(s.avg_temp - y.avg_temp) <= 0.05 THEN 'match'
        ELSE 'mismatch' END AS status
FROM station_series s FULL JOIN year_series y USING (year)
