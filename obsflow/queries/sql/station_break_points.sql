WITH splits AS (
    SELECT station_id, CAST(count(*) OVER (PARTITION BY station_id) AS INT) AS months,
        make_date(year, month, 1) AS break_month, row_number() OVER record - 1 AS k,
        avg(anomaly) OVER (record ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            - avg(anomaly) OVER (record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS shift_c
    FROM anomalies WINDOW record AS (PARTITION BY station_id ORDER BY year, month)
),
best AS (
    SELECT *, k * (months - k) / months * shift_c ** 2 AS score
    FROM splits WHERE months >= 10 AND k BETWEEN 3 AND months - 3
    QUALIFY score >= max(score) OVER (PARTITION BY station_id) - 1e-9
)
SELECT DISTINCT ON (station_id) station_id, months, break_month, shift_c, score FROM best ORDER BY station_id, k
