SELECT object_key, row_no, year, avg_temp FROM result_rows
