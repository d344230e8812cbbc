WITH used AS (
    SELECT kind, code, count(*) AS uses
    FROM (
        SELECT unnest(['station', 'country', 'element']) AS kind,
            unnest([station_id, left(station_id, 2), element]) AS code
        FROM observations
    )
    GROUP BY ALL
),
listed AS (
    SELECT 'station' AS kind, station_id AS code FROM stations
    UNION ALL SELECT 'country', country_code FROM countries
    UNION ALL SELECT 'element', element_code FROM element_units
)
SELECT kind, code, 'unlisted' AS problem, uses AS observations FROM used ANTI JOIN listed USING (kind, code)
UNION ALL
SELECT kind, code, 'unused', 0 FROM listed ANTI JOIN used USING (kind, code)
