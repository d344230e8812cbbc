WITH versions AS (
    SELECT station_id, obs_date, element,
        row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY issued_at, change_id)::INT AS version,
        data_value, issued_at AS valid_from
    FROM usable_changes
    UNION ALL
    SELECT station_id, obs_date, element, 0, data_value, NULL
    FROM daily SEMI JOIN usable_changes USING (station_id, obs_date, element)
)
SELECT *, lead(valid_from) OVER (PARTITION BY station_id, obs_date, element ORDER BY version) AS valid_to FROM versions
