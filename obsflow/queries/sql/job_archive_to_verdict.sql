WITH outputs AS (
    SELECT unnest(['series_by_year', 'series_by_station', 'from_years', 'from_stations', 'spot_check',
        'chart_by_year', 'chart_by_station']) AS output_name
),
delivered AS (
    SELECT unnest(['series_', 'chart_']) || layout AS output_name, year FROM layout_series
    UNION ALL
    SELECT table_name, year FROM published_series WHERE (SELECT total > 0 FROM verdict)
    UNION ALL
    SELECT 'spot_check', year FROM layout_series WHERE year IN (1950, 1975, 1990, 2000, 2020)
)
SELECT output_name, count(year) AS row_count, min(year) AS first_year, max(year) AS last_year,
    (SELECT passed FROM verdict) AS passed
FROM outputs LEFT JOIN delivered USING (output_name)
GROUP BY output_name
