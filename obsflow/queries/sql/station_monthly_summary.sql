WITH scaled AS (
    SELECT station_id, obs_date,
        CASE element WHEN 'TMAX' THEN data_value / 10 END AS tmax,
        CASE element WHEN 'TMIN' THEN data_value / 10 END AS tmin,
        CASE element WHEN 'PRCP' THEN data_value / 10 END AS prcp
    FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP')
)
SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
    count(tmax)::INT AS tmax_days, count(tmin)::INT AS tmin_days, count(prcp)::INT AS prcp_days,
    avg(tmax) AS mean_tmax, max(tmax) AS highest_tmax, avg(tmin) AS mean_tmin, min(tmin) AS lowest_tmin,
    sum(prcp) AS prcp_mm,
    (count(*) FILTER (tmax > 25))::INT AS summer_days,
    (count(*) FILTER (tmin < 0))::INT AS frost_days,
    (count(*) FILTER (prcp >= 1))::INT AS wet_days
FROM scaled GROUP BY ALL
