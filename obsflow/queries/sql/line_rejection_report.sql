SELECT layout,
    CASE WHEN line = '' THEN 'blank'
        WHEN starts_with(line, 'ID,DATE,') THEN 'header'
        WHEN len(f) < 4 THEN 'too_short'
        WHEN year IS NULL THEN 'bad_year'
        WHEN f[3] <> 'TMAX' THEN 'other_element'
        WHEN f[4] = '' THEN 'empty_value'
        WHEN layout = 'by_station' AND len(f) < 6 THEN 'no_flag_field'
        WHEN f[6] <> '' THEN 'flagged'
        WHEN number IS NULL THEN 'bad_value'
        ELSE 'accepted' END AS outcome,
    count(*) AS line_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY layout) AS share_pct
FROM split_lines GROUP BY layout, outcome
