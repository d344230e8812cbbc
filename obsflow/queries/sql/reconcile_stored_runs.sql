WITH inputs AS (
    SELECT run, count(object_key) AS present, count(*) FILTER (readable) AS usable
    FROM result_folders LEFT JOIN result_files ON object_key = any_csv GROUP BY run
),
counts AS (
    SELECT run, count(*) AS total, count(*) FILTER (abs_diff <= 0.05) AS matched, matched / total * 100 AS match_pct
    FROM run_pairs GROUP BY run
)
SELECT run,
    CASE WHEN present < 2 THEN 'missing_input'
        WHEN usable < 2 THEN 'unreadable'
        WHEN match_pct IS NULL THEN 'no_common_year'
        WHEN match_pct >= 90 THEN 'passed'
        ELSE 'failed' END AS status,
    coalesce(total, 0) AS total, coalesce(matched, 0) AS matched, match_pct, printf('%.2f', match_pct) AS shown_pct
FROM inputs LEFT JOIN counts USING (run)
