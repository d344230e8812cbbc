SELECT year, avg_temp FROM year_series
