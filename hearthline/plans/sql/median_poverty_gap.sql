-- uses: ranked_households
SELECT survey_year, line AS pov_line, min(x) FILTER (2 * cum_w >= poor_w) AS poor_inc_med,
       (line - poor_inc_med) / nullif(line, 0) AS median_gap
FROM (SELECT *, max(cum_w) FILTER (poor = 1) OVER (PARTITION BY survey_year) AS poor_w FROM ranked_households)
GROUP BY survey_year, line
