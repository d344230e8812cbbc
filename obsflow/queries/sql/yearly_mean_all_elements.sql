SELECT element, year, unit_name, count(*) AS readings, avg(number) / divisor AS avg_value
FROM element_readings JOIN element_units ON element = element_code
WHERE layout = 'by_year' AND divisor > 0
GROUP BY element, year, unit_name, divisor
