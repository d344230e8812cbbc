SELECT line, year, number FROM split_lines WHERE layout = 'by_year' AND year IS NOT NULL AND number IS NOT NULL
