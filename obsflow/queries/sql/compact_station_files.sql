SELECT if(regexp_matches(f[2], '^[0-9]{4}'), left(f[2], 4), 'unknown') AS year_label,
    count(*) AS line_count, count(DISTINCT f[1]) AS stations, CAST(sum(length(line)) AS BIGINT) AS characters
FROM split_lines
WHERE layout = 'by_station' AND line <> '' AND NOT starts_with(line, 'ID,DATE,')
GROUP BY ALL
