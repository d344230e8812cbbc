WITH yearly AS (SELECT station_id, year, avg(anomaly) AS anomaly FROM anomalies GROUP BY ALL),
robust AS (
    SELECT a.station_id, median((b.anomaly - a.anomaly) / (b.year - a.year)) AS slope
    FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.year < b.year GROUP BY ALL
)
SELECT station_id, CAST(count(*) AS INT) AS years, min(year) AS first_year, max(year) AS last_year,
    10 * regr_slope(anomaly, year) AS slope_per_decade, 10 * min(slope) AS robust_per_decade
FROM yearly JOIN robust USING (station_id) GROUP BY ALL HAVING count(*) >= 5
