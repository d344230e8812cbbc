SELECT file_name, line FROM split_lines WHERE layout = 'by_station' AND f[6] = ''
