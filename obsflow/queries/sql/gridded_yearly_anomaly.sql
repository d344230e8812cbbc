WITH cells AS (
    SELECT year, floor(latitude / 5) * 5 + 2.5 AS centre, floor(longitude / 5) AS sector,
        count(DISTINCT station_id) AS stations, avg(anomaly) AS anomaly
    FROM anomalies JOIN located_stations USING (station_id)
    WHERE latitude < 90 AND longitude < 180 GROUP BY ALL
)
SELECT year, count(*) AS cells, CAST(sum(stations) AS BIGINT) AS stations,
    sum(anomaly * cos(radians(centre))) / sum(cos(radians(centre))) AS anomaly_c
FROM cells GROUP BY year
