-- uses: ranked_households
SELECT survey_year, line AS pov_line,
       count(*) FILTER (poor = 1 AND flag = 1) AS n_both, count(*) FILTER (poor > flag) AS n_computed_only,
       count(*) FILTER (poor < flag) AS n_official_only, count(*) FILTER (poor = 0 AND flag = 0) AS n_neither,
       count(*) - count(flag) AS n_unflagged,
       sum(w * poor) FILTER (flag IS NOT NULL) / sum(w) FILTER (flag IS NOT NULL) AS rate_computed,
       sum(w * flag) / sum(w) FILTER (flag IS NOT NULL) AS rate_official
FROM (SELECT *, CASE WHEN vhpobreza IN (0, 1) THEN vhpobreza END AS flag FROM ranked_households)
GROUP BY ALL
