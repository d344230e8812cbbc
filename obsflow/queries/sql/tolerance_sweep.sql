WITH tolerances AS (SELECT CAST(unnest([0, 0.01, 0.02, 0.05, 0.1, 0.5, 1]) AS DOUBLE) AS max_diff),
per_run AS (
    SELECT max_diff, run, count(*) AS pairs, count(*) FILTER (abs_diff <= max_diff) AS matched
    FROM (SELECT *, unnest((SELECT list(max_diff) FROM tolerances)) AS max_diff FROM run_pairs)
    GROUP BY ALL
)
SELECT max_diff, CAST(coalesce(sum(pairs), 0) AS BIGINT) AS pairs, CAST(coalesce(sum(matched), 0) AS BIGINT) AS matched,
    count(run) AS runs, count(*) FILTER (10 * matched >= 9 * pairs) AS runs_passed
FROM tolerances LEFT JOIN per_run USING (max_diff)
GROUP BY max_diff
