WITH RECURSIVE spells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY start_date, station_id) AS spell FROM hot_spells
),
spell_days AS MATERIALIZED (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM spells),
links AS MATERIALIZED (
    SELECT DISTINCT a.spell, b.spell AS other
    FROM spell_days a JOIN spell_days b USING (day)
    JOIN station_distances d ON d.station_id = a.station_id AND d.neighbour_id = b.station_id
    WHERE distance_m <= 100000
),
reached AS (
    SELECT spell, spell AS member FROM links
    UNION
    SELECT reached.spell, other FROM reached JOIN links ON links.spell = member
),
event_days AS (
    SELECT *, count(*) OVER (PARTITION BY event, day) AS width
    FROM spell_days JOIN (SELECT spell, min(member) AS event FROM reached GROUP BY spell) USING (spell)
)
SELECT min(start_date) AS start_date, arg_min(station_id, spell) AS first_station_id, max(end_date) AS end_date,
    count(DISTINCT station_id) AS stations, count(DISTINCT spell) AS spells, count(*) AS station_days,
    max(width) AS widest, max(peak_c) AS peak_c
FROM event_days GROUP BY event
