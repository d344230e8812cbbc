SELECT year, number / 10 AS temp_c FROM tmax_readings WHERE layout = 'by_year'
