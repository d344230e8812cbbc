WITH weighted AS (
    SELECT year, temp_c, 1 / count(*) OVER (PARTITION BY coalesce(site_id, station_id), obs_date) AS weight
    FROM daily_tmax LEFT JOIN sites USING (station_id)
)
SELECT year, count(*) AS station_days, round(sum(weight))::BIGINT AS site_days, avg(temp_c) AS avg_temp,
    sum(weight * temp_c) / sum(weight) AS avg_of_sites
FROM weighted GROUP BY year
