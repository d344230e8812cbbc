WITH rain AS (
    SELECT station_id, obs_date, data_value, data_value >= 10 AS wet,
        obs_date - row_number() OVER (PARTITION BY station_id, wet ORDER BY obs_date)::INT AS spell,
        CASE WHEN count(*) OVER five_days = 5 THEN sum(data_value) OVER five_days END AS event_total
    FROM daily WHERE element = 'PRCP'
    WINDOW five_days AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)
)
SELECT station_id, year(obs_date)::INT AS year, count(*) AS days, sum(data_value) / 10 AS total_mm,
    max(data_value) / 10 AS wettest_day_mm, max(event_total) / 10 AS wettest_event_mm,
    coalesce(max(spell_days) FILTER (NOT wet), 0) AS longest_dry_spell,
    coalesce(max(spell_days) FILTER (wet), 0) AS longest_wet_spell
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, wet, spell ORDER BY obs_date)::INT AS spell_days FROM rain)
GROUP BY ALL
