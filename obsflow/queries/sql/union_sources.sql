SELECT year, avg_temp, origin FROM tagged_series
