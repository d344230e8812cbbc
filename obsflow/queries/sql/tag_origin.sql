SELECT year, avg_temp, 'processed/TMAX_avg_from_year_files/' AS origin FROM year_series
