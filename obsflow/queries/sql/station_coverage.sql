SELECT station_id, element, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS days,
    CAST(count(DISTINCT year(obs_date)) AS INT) AS years, days / (last_date - first_date + 1) AS completeness,
    CAST(coalesce(max(gap), 0) AS INT) AS longest_gap, station_id IN (SELECT station_id FROM stations) AS listed
FROM (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station_id, element ORDER BY obs_date) - 1 AS gap FROM daily
)
GROUP BY station_id, element
