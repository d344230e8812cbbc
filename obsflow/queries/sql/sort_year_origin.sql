SELECT year, origin, avg_temp AS result FROM tagged_series ORDER BY year, origin
