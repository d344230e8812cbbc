SELECT f[2] AS date_text, year FROM split_lines WHERE layout = 'by_year'
