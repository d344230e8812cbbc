WITH marked AS (
    SELECT element, coalesce(s_flag, '') AS source, CAST(year(obs_date) // 10 * 10 AS INT) AS decade, q_flag,
        count(q_flag) OVER (PARTITION BY element, source, decade, q_flag) AS frequency
    FROM observations
)
SELECT element, source AS s_flag, decade, count(*) AS observations, count(q_flag) AS flagged,
    100 * count(q_flag) / count(*) AS flagged_pct, first(q_flag ORDER BY frequency DESC, q_flag) AS top_flag
FROM marked GROUP BY ALL
