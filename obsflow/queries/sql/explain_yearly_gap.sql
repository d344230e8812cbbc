WITH strict_lines AS (
    SELECT *, row_number() OVER (PARTITION BY layout, line) AS copy FROM tmax_readings WHERE len(f) >= 6
),
strict_years AS (
    SELECT year, avg(number) FILTER (layout = 'by_year') / 10 AS avg_temp,
        count(*) FILTER (alone AND layout = 'by_year') AS unpaired_years,
        count(*) FILTER (alone AND layout = 'by_station') AS unpaired_stations
    FROM (SELECT *, count(*) OVER (PARTITION BY line, copy) = 1 AS alone FROM strict_lines)
    GROUP BY year
)
SELECT year, c.avg_temp - a.avg_temp AS total_gap, b.avg_temp - a.avg_temp AS rule_gap,
    c.avg_temp - b.avg_temp AS data_gap, unpaired_years, unpaired_stations
FROM year_series a JOIN strict_years b USING (year) JOIN station_series c USING (year)
WHERE b.avg_temp IS NOT NULL
