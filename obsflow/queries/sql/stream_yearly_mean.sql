SELECT year, count(*) AS readings, avg(number) / 10 AS avg_temp FROM tmax_readings WHERE layout = 'by_year' GROUP BY ALL
