SELECT file_name, line FROM station_lines
