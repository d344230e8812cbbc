WITH candidates AS (
    SELECT *, coalesce(f[6], '') = '' AS lenient, row_number() OVER (PARTITION BY line) AS copy
    FROM split_lines WHERE layout = 'by_year' AND f[3] = 'TMAX' AND year IS NOT NULL AND number IS NOT NULL
)
SELECT year, count(*) AS candidates,
    avg(number) / 10 AS avg_with_flagged,
    avg(number) FILTER (lenient) / 10 AS avg_lenient,
    avg(number) FILTER (lenient AND len(f) >= 6) / 10 AS avg_strict,
    avg(number) FILTER (lenient AND isfinite(number) AND number <> -9999) / 10 AS avg_without_markers,
    avg(number) FILTER (lenient AND copy = 1) / 10 AS avg_distinct
FROM candidates GROUP BY year
