WITH gaps AS (
    SELECT station_id, obs_date, temp_c, lead(temp_c) OVER record AS next_c,
        CAST(lead(obs_date) OVER record - obs_date - 1 AS INT) AS gap_days
    FROM daily_tmax WINDOW record AS (PARTITION BY station_id ORDER BY obs_date)
    QUALIFY gap_days BETWEEN 1 AND 5
)
SELECT station_id, obs_date + CAST(step AS INT) AS obs_date, gap_days,
    temp_c + (next_c - temp_c) * step / (gap_days + 1) AS temp_c
FROM (SELECT *, unnest(generate_series(1, gap_days)) AS step FROM gaps)
