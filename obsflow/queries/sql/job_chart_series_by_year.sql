SELECT 'TMAX Media Global' AS series, year, avg_temp FROM year_series
