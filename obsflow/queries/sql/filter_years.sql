SELECT year, avg_temp FROM year_series WHERE year IN (1950, 1975, 1990, 2000, 2020)
