SELECT file_name, line FROM split_lines WHERE layout = 'by_year' AND (len(f) < 6 OR f[6] = '')
