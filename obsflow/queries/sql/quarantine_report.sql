SELECT file_name,
    CASE WHEN line = '' THEN 'blank'
        WHEN starts_with(line, 'ID,DATE,') THEN 'header'
        WHEN len(f) < 4 THEN 'too_short'
        WHEN NOT regexp_full_match(f[1], '[A-Z0-9]{11}') THEN 'bad_station'
        WHEN NOT regexp_full_match(f[2], '(17|18|19|20)[0-9]{6}')
            OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[3], '[A-Z0-9]{4}') THEN 'bad_element'
        WHEN f[4] IN ('-9999', '-09999') THEN 'missing_value'
        ELSE 'bad_value' END AS reason,
    count(*) AS line_count, min(line) AS example
FROM split_lines ANTI JOIN observations USING (line)
WHERE layout = 'by_year'
GROUP BY ALL
