SELECT run, year, source || '/' AS origin, avg_temp AS result
FROM result_folders JOIN result_rows ON object_key = part_csv
WHERE year IN (1950, 1975, 1990, 2000, 2020)
