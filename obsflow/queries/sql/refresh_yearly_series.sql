WITH old AS (SELECT year, count(*) AS days, avg(temp_c) AS mean FROM daily_tmax GROUP BY ALL),
new AS (
    SELECT CAST(year(obs_date) AS INT) AS year, count(*) AS days, avg(data_value / 10) AS mean
    FROM merged_daily WHERE element = 'TMAX' GROUP BY ALL
)
SELECT year, coalesce(old.days, 0) AS days_before, old.mean AS avg_before,
    coalesce(new.days, 0) AS days_after, new.mean AS avg_after
FROM old FULL JOIN new USING (year)
