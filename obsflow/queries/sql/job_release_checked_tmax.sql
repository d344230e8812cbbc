WITH judged AS (
    SELECT d.station_id, d.obs_date, d.temp_c AS original_c,
        CASE WHEN s.temp_c IS NOT NULL THEN 'suspect' WHEN n.temp_c IS NOT NULL THEN 'neighbours'
            WHEN c.station_id <> first_station_id OR month_start <> first_month_start THEN 'copied' END AS reason
    FROM daily_tmax d
    LEFT JOIN suspect_days s USING (station_id, obs_date)
    LEFT JOIN contradicted_days n USING (station_id, obs_date)
    LEFT JOIN copied_months c ON c.station_id = d.station_id AND month_start = make_date(year, month, 1)
),
gaps AS (
    SELECT *, lead(original_c) OVER record AS next_c, lead(obs_date) OVER record - obs_date - 1 AS gap_days
    FROM judged WHERE reason IS NULL WINDOW record AS (PARTITION BY station_id ORDER BY obs_date)
    QUALIFY gap_days BETWEEN 1 AND 5
),
estimates AS (
    SELECT station_id, obs_date + CAST(step AS INT) AS obs_date,
        original_c + (next_c - original_c) * step / (gap_days + 1) AS estimate_c
    FROM (SELECT *, unnest(generate_series(1, gap_days)) AS step FROM gaps)
)
SELECT station_id, obs_date, original_c,
    if(reason IS NULL AND original_c IS NOT NULL, original_c, estimate_c) AS released_c,
    CASE WHEN reason IS NULL THEN if(original_c IS NULL, 'filled', 'accepted')
        ELSE if(estimate_c IS NULL, 'withdrawn', 'replaced') END AS status,
    reason
FROM judged FULL JOIN estimates USING (station_id, obs_date)
