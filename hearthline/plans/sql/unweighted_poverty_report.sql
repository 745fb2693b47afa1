-- uses: sampled_households
SELECT survey_year, count(x) AS n_households, avg(x) AS mean_inc, median_inc, 0.6::DOUBLE * median_inc AS pov_line,
       avg((x < 0.6::DOUBLE * median_inc)::INT) AS pov_rate
FROM (SELECT survey_year, x, median(x) OVER (PARTITION BY survey_year) AS median_inc FROM sampled_households)
GROUP BY survey_year, median_inc
