WITH classified AS (
    SELECT CAST(make_timestamp(epoch_us(c.issued_at)) AS DATE) AS issue_date, u.change_type AS kind, u.obs_date
    FROM distinct_changes c LEFT JOIN usable_changes u USING (change_id)
)
SELECT issue_date, count(*) AS changes,
    count(*) FILTER (kind = 'insert') AS inserts,
    count(*) FILTER (kind = 'update') AS updates,
    count(*) FILTER (kind = 'delete') AS deletes,
    count(*) FILTER (kind IS NULL) AS unusable,
    count(*) FILTER (kind = 'insert' AND obs_date < issue_date - 7) AS late_inserts
FROM classified GROUP BY issue_date
