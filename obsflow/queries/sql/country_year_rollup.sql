WITH members AS (
    SELECT left(station_id, 2) AS code, year, station_id, count(*) AS days, sum(temp_c) AS total, avg(temp_c) AS mean
    FROM daily_tmax GROUP BY station_id, CUBE (code, year)
)
SELECT coalesce(code, 'ALL') AS country_code, coalesce(CAST(year AS VARCHAR), 'ALL') AS period, country_name,
    count(DISTINCT station_id) AS stations, CAST(sum(days) AS BIGINT) AS days,
    sum(total) / sum(members.days) AS avg_temp, avg(mean) AS avg_of_stations
FROM members LEFT JOIN countries ON code = countries.country_code
GROUP BY code, year, country_name
