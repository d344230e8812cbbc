-- The terms that the other statements in this folder build on. Lists count from 1.
WITH
all_lines AS (
    SELECT 'by_year' AS layout, file_name, line FROM year_lines
    UNION ALL
    SELECT 'by_station', file_name, line FROM station_lines
),

-- Every line with its fields, and its year and number where it has them.
split_lines AS (
    SELECT *,
        string_split(line, ',') AS f,
        CASE WHEN regexp_full_match(left(f[2], 4), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(left(f[2], 4) AS INT) END AS year,
        CASE WHEN regexp_full_match(
                lower(f[4]), '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
            THEN TRY_CAST(f[4] AS DOUBLE) END AS number
    FROM all_lines
),

element_readings AS (
    SELECT *, f[3] AS element
    FROM split_lines
    WHERE year IS NOT NULL AND number IS NOT NULL AND (f[6] = '' OR (layout = 'by_year' AND len(f) < 6))
),

tmax_readings AS (SELECT * FROM element_readings WHERE element = 'TMAX'),

layout_series AS (SELECT layout, year, avg(number) / 10 AS avg_temp FROM tmax_readings GROUP BY ALL),
year_series AS (SELECT year, avg_temp FROM layout_series WHERE layout = 'by_year'),
station_series AS (SELECT year, avg_temp FROM layout_series WHERE layout = 'by_station'),

tagged_series AS (
    SELECT *, 'processed/TMAX_avg_from_year_files/' AS origin FROM year_series
    UNION ALL
    SELECT *, 'processed/TMAX_yearly_avg_all_stations/' FROM station_series
),

published_series AS (
    SELECT if(layout = 'by_year', 'from_years', 'from_stations') AS table_name, year,
        CASE WHEN isfinite(avg_temp) THEN TRY_CAST(avg_temp AS FLOAT) END AS avg_temp
    FROM layout_series
),

comparison AS (
    SELECT year, s.avg_temp AS avg_temp_from_stations, y.avg_temp AS avg_temp_from_years,
        abs(s.avg_temp - y.avg_temp) AS abs_diff, abs_diff <= 0.05 AS is_valid
    FROM station_series s JOIN year_series y USING (year)
),

verdict AS (
    SELECT count(*) AS total, count(*) FILTER (is_valid) AS matched,
        matched / nullif(total, 0) * 100 AS match_pct,
        coalesce(match_pct >= 90, false) AS passed,
        if(total = 0, 'the series have no year in common',
            printf('%d of %d common years match (%.2f%%)', matched, total, match_pct)) AS summary,
        if(passed, 'Passed: ', 'Failed: ') || summary || '; the threshold is 90%' AS message
    FROM comparison
),

distinct_changes AS (SELECT DISTINCT * FROM line_changes),

-- The valid observations of both layouts and of the change feed.
valid_lines AS (
    SELECT * EXCLUDE (f), f[1] AS station_id, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS obs_date,
        f[3] AS element, TRY_CAST(f[4] AS INT) AS data_value,
        nullif(f[5], '') AS m_flag, nullif(f[6], '') AS q_flag, nullif(f[7], '') AS s_flag, nullif(f[8], '') AS obs_time
    FROM (
        SELECT *, string_split(line, ',') AS f
        FROM (FROM all_lines UNION ALL BY NAME SELECT 'feed' AS layout, * FROM distinct_changes)
    )
    WHERE regexp_full_match(f[1], '[A-Z0-9]{11}') AND regexp_full_match(f[2], '[0-9]{8}')
        AND regexp_full_match(f[3], '[A-Z0-9]{4}') AND regexp_full_match(f[4], '-?[0-9]{1,5}')
        AND year(obs_date) BETWEEN 1700 AND 2099 AND data_value <> -9999
),

observations AS (SELECT * FROM valid_lines WHERE layout = 'by_year'),

daily AS (
    SELECT station_id, obs_date, element, max(data_value) AS data_value, count(*) AS reports
    FROM observations WHERE q_flag IS NULL GROUP BY ALL
),

daily_tmax AS (
    SELECT station_id, obs_date, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
        data_value AS tenths, data_value / 10 AS temp_c
    FROM daily WHERE element = 'TMAX'
),

monthly_means AS (
    SELECT station_id, year, month, avg(temp_c) AS mean_c FROM daily_tmax GROUP BY ALL HAVING count(*) >= 20
),

anomalies AS (
    SELECT station_id, year, month, mean_c - avg(mean_c) OVER same_month AS anomaly
    FROM monthly_means
    WINDOW same_month AS (PARTITION BY station_id, month)
    QUALIFY count(*) OVER same_month >= 3
),

usable_changes AS (
    SELECT change_id, issued_at, change_type, station_id, obs_date, element,
        CASE WHEN change_type <> 'delete' AND q_flag IS NULL THEN data_value END AS data_value
    FROM valid_lines WHERE layout = 'feed' AND change_type IN ('insert', 'update', 'delete')
),

latest_changes AS (
    SELECT * FROM usable_changes
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY issued_at DESC, change_id DESC) = 1
),

merged_daily AS (
    SELECT station_id, obs_date, element, data_value, change_id FROM latest_changes WHERE data_value IS NOT NULL
    UNION ALL
    SELECT station_id, obs_date, element, data_value, NULL
    FROM daily ANTI JOIN latest_changes USING (station_id, obs_date, element)
),

located_stations AS (SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),

-- Distances between stations less than a degree of latitude, about 111 km, apart.
station_distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
        CAST(round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )))) AS INT) AS distance_m
    FROM located_stations a
    JOIN located_stations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 AND a.station_id <> b.station_id
),

neighbours AS (
    SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INT AS place,
        neighbour_id, distance_m
    FROM station_distances WHERE distance_m <= 100000 QUALIFY place <= 5
),

sites AS (
    WITH RECURSIVE links AS MATERIALIZED (FROM station_distances WHERE distance_m <= 2000),
    reached AS (
        SELECT station_id, station_id AS member FROM stations
        UNION
        SELECT reached.station_id, neighbour_id FROM reached JOIN links ON links.station_id = member
    )
    SELECT station_id, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY station_id
),

hot_spells AS (
    WITH thresholds AS (
        SELECT station_id, min(temp_c) AS threshold_c
        FROM (
            FROM daily_tmax
            QUALIFY 10 * count(*) OVER (PARTITION BY station_id ORDER BY tenths)
                >= 9 * count(*) OVER (PARTITION BY station_id)
        )
        GROUP BY ALL
    ),
    hot AS (
        SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INT) AS spell
        FROM daily_tmax JOIN thresholds USING (station_id) WHERE temp_c > threshold_c
    )
    SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INT) AS days,
        threshold_c, max(temp_c) AS peak_c, avg(temp_c) AS mean_c
    FROM hot GROUP BY station_id, threshold_c, spell HAVING count(*) >= 3
),

suspect_days AS (
    WITH days AS (
        SELECT d.*, n.data_value AS tmin, d.tenths - p.tenths AS over_before, d.tenths - f.tenths AS over_after,
            sum(CAST(d.tenths IS DISTINCT FROM p.tenths AS INT))
                OVER (PARTITION BY d.station_id ORDER BY d.obs_date) AS run
        FROM daily_tmax d
        LEFT JOIN daily_tmax p ON p.station_id = d.station_id AND p.obs_date = d.obs_date - 1
        LEFT JOIN daily_tmax f ON f.station_id = d.station_id AND f.obs_date = d.obs_date + 1
        LEFT JOIN daily n ON n.station_id = d.station_id AND n.obs_date = d.obs_date AND n.element = 'TMIN'
    )
    SELECT station_id, obs_date, temp_c,
        tenths NOT BETWEEN -900 AND 600 AS out_of_range,
        (tenths < tmin) IS TRUE AS below_tmin,
        ((over_before >= 150 AND over_after >= 150) OR (over_before <= -150 AND over_after <= -150)) IS TRUE AS spike,
        count(*) OVER (PARTITION BY station_id, run) >= 5 AS stuck
    FROM days QUALIFY out_of_range OR below_tmin OR spike OR stuck
),

contradicted_days AS (
    -- Materialized, or the two sets of days may be joined on the date alone first.
    WITH wanted AS MATERIALIZED (FROM daily_tmax JOIN neighbours USING (station_id))
    SELECT d.station_id, d.obs_date, d.temp_c, CAST(count(*) AS INT) AS neighbours,
        median(o.tenths) / 10 AS median_c, d.temp_c - median_c AS deviation_c
    FROM wanted d JOIN daily_tmax o ON o.station_id = d.neighbour_id AND o.obs_date = d.obs_date
    GROUP BY d.station_id, d.obs_date, d.temp_c, d.tenths
    HAVING count(*) >= 2 AND abs(d.tenths - median(o.tenths)) > 100
),

copied_months AS (
    WITH patterns AS (
        SELECT station_id, make_date(year, month, 1) AS month_start, CAST(count(*) AS INT) AS days,
            string_agg(day(obs_date) || ':' || tenths, ' ' ORDER BY obs_date) AS pattern
        FROM daily_tmax GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT tenths) >= 5
    )
    SELECT station_id, month_start, days, count(*) OVER (PARTITION BY pattern) AS group_size,
        first(station_id) OVER earliest AS first_station_id, first(month_start) OVER earliest AS first_month_start
    FROM patterns
    WINDOW earliest AS (PARTITION BY pattern ORDER BY month_start, station_id)
    QUALIFY group_size > 1
),

result_folders AS (
    SELECT run, source, count(csv_key) AS csv_files, min(csv_key) AS any_csv,
        min(csv_key) FILTER (contains(csv_key, 'part-')) AS part_csv
    FROM (
        SELECT *, CASE WHEN starts_with(object_key, run || '/' || source || '/') AND ends_with(object_key, '.csv')
            THEN object_key END AS csv_key
        FROM (
            SELECT object_key, split_part(object_key, '/', 1) AS run, unnest(['stations', 'years']) AS source
            FROM result_objects WHERE contains(object_key, '/')
        )
    )
    GROUP BY ALL
),

result_files AS (
    SELECT object_key, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines,
        list_position(string_split(lines[1], ','), 'year') AS year_at,
        list_position(string_split(lines[1], ','), 'avg_temp') AS mean_at,
        year_at IS NOT NULL AND mean_at IS NOT NULL AS readable
    FROM result_objects WHERE ends_with(object_key, '.csv')
),

result_rows AS (
    SELECT object_key, CAST(row_no AS INT) AS row_no,
        CASE WHEN regexp_full_match(f[year_at], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(f[year_at] AS INT) END AS year,
        CASE WHEN regexp_full_match(
                lower(f[mean_at]), '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
            THEN TRY_CAST(f[mean_at] AS DOUBLE) END AS avg_temp
    FROM (
        SELECT object_key, year_at, mean_at,
            generate_subscripts(lines[2:], 1) AS row_no, string_split(unnest(lines[2:]), ',') AS f
        FROM result_files WHERE readable
    )
),

run_rows AS (SELECT run, source, year, avg_temp FROM result_folders JOIN result_rows ON object_key = any_csv),

run_pairs AS (
    SELECT run, abs(s.avg_temp - y.avg_temp) AS abs_diff
    FROM run_rows s JOIN run_rows y USING (run, year)
    WHERE s.source = 'stations' AND y.source = 'years'
)
