SELECT run, source, object_key,
    CASE WHEN object_key IS NULL THEN 'no_file'
        WHEN lines IS NULL THEN 'unreadable'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN year_at IS NULL THEN 'no_year_column'
        ELSE 'no_avg_temp_column' END AS problem
FROM result_folders LEFT JOIN result_files ON object_key = part_csv
WHERE readable IS NOT TRUE
