SELECT 'TMAX mean of all stations' AS series, year, avg_temp FROM station_series
