SELECT line, CAST(len(f) AS INT) AS field_count FROM split_lines WHERE layout = 'by_year'
