WITH records AS (SELECT list(DISTINCT year) AS years FROM daily_tmax GROUP BY station_id)
SELECT year, count(*) AS active,
    count(*) FILTER (year = list_min(years)) AS first_seen,
    count(*) FILTER (list_contains(years, year - 1)) AS continuing,
    active - first_seen - continuing AS resumed,
    count(*) FILTER (year = list_max(years)) AS last_seen
FROM (SELECT years, unnest(years) AS year FROM records) GROUP BY year
