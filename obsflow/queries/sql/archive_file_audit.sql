WITH raw AS (
    SELECT layout, file_name, count(*) AS line_count, count(*) FILTER (starts_with(line, 'ID,DATE,')) AS headers,
        count(*) - count(DISTINCT line) AS repeated, CAST(max(length(line)) AS INT) AS longest
    FROM all_lines GROUP BY ALL
),
parsed AS (
    SELECT layout, file_name, count(*) AS valid, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(*) FILTER (file_name <> if(layout = 'by_year', strftime(obs_date, '%Y'), station_id) || '.csv')
            AS misfiled
    FROM valid_lines GROUP BY ALL
)
SELECT layout, file_name, line_count, headers, coalesce(valid, 0) AS valid, coalesce(misfiled, 0) AS misfiled,
    repeated, longest, first_date, last_date
FROM raw LEFT JOIN parsed USING (layout, file_name)
