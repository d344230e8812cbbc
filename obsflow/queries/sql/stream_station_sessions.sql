WITH starts AS (
    SELECT *, coalesce(epoch_us(issued_at) - epoch_us(lag(issued_at) OVER feed) > 72 * 3600e6, true) AS is_start
    FROM usable_changes WHERE change_type = 'insert'
    WINDOW feed AS (PARTITION BY station_id ORDER BY issued_at, change_id)
)
SELECT station_id, min(issued_at) AS first_at, max(issued_at) AS last_at, count(*) AS inserts
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY station_id ORDER BY issued_at, change_id) AS number FROM starts)
GROUP BY station_id, number
