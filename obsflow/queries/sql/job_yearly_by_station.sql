SELECT year, avg_temp FROM station_series
