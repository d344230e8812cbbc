WITH own AS MATERIALIZED (FROM monthly_means JOIN neighbours USING (station_id)),
offsets AS (
    SELECT own.station_id, neighbour_id, avg(own.mean_c - other.mean_c) AS offset_c
    FROM own
    JOIN monthly_means other ON other.station_id = neighbour_id AND other.year = own.year AND other.month = own.month
    GROUP BY ALL HAVING count(*) >= 3
),
proposals AS (
    SELECT o.station_id, year, month, mean_c + offset_c AS proposal
    FROM offsets o JOIN monthly_means m ON m.station_id = o.neighbour_id
)
SELECT station_id, make_date(year, month, 1) AS month_start, count(*)::INT AS neighbours,
    median(proposal) AS estimate_c, stddev_samp(proposal) AS spread_c
FROM proposals ANTI JOIN monthly_means USING (station_id, year, month)
GROUP BY ALL HAVING count(*) >= 2
