SELECT year, avg_temp_from_stations, avg_temp_from_years, is_valid FROM comparison
