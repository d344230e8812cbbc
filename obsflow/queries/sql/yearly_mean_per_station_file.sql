SELECT file_name, year, count(*) AS readings, sum(number) / 10 AS sum_temp, avg(number) / 10 AS avg_temp
FROM tmax_readings WHERE layout = 'by_station' GROUP BY ALL
