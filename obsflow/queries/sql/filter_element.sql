SELECT file_name, line FROM split_lines WHERE layout = 'by_year' AND f[3] = 'TMAX'
