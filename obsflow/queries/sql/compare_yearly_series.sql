SELECT year, avg_temp_from_stations, avg_temp_from_years, abs_diff, is_valid FROM comparison
