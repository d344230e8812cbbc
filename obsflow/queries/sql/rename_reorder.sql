SELECT year, 'processed/TMAX_avg_from_year_files/' AS origin, avg_temp AS result FROM year_series
