SELECT layout, year, number / 10 AS temp_c FROM tmax_readings
