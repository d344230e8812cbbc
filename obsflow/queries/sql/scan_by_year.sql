SELECT file_name, line FROM year_lines
