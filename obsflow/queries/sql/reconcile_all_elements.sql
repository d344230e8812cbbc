WITH listed AS (SELECT element_code AS element, divisor FROM element_units WHERE divisor > 0),
sides AS (
    SELECT layout, element, year, avg(number) / divisor AS mean
    FROM element_readings JOIN listed USING (element) GROUP BY layout, element, year, divisor
),
years AS (
    SELECT element, year, abs(s.mean - y.mean) AS abs_diff
    FROM (FROM sides WHERE layout = 'by_station') s
    FULL JOIN (FROM sides WHERE layout = 'by_year') y USING (element, year)
)
SELECT element, count(abs_diff) AS total, count(year) - total AS one_sided,
    count(*) FILTER (abs_diff <= 0.05) AS matched,
    matched / nullif(total, 0) * 100 AS match_pct, coalesce(match_pct >= 90, false) AS passed
FROM listed LEFT JOIN years USING (element)
GROUP BY element
