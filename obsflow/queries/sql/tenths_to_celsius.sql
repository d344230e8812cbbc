SELECT f[4] AS value_text, number / 10 AS temp_c FROM split_lines WHERE layout = 'by_year' AND f[3] = 'TMAX'
