SELECT year, count(*) AS readings, sum(number) / 10 AS sum_temp FROM tmax_readings WHERE layout = 'by_year' GROUP BY ALL
