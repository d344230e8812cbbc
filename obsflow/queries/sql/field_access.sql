SELECT f[2] AS date_text, f[3] AS element_text, f[4] AS value_text, f[6] AS q_flag_text
FROM split_lines WHERE layout = 'by_year'
