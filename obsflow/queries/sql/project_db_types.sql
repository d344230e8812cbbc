SELECT year, avg_temp FROM published_series WHERE table_name = 'from_years'
