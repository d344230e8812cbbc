SELECT year, origin, avg_temp AS result FROM tagged_series WHERE year IN (1950, 1975, 1990, 2000, 2020)
