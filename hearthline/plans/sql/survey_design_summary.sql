-- uses: sampled_households
SELECT survey_year, count(*) AS n_sampled, count(*) FILTER (w > 0) AS n_weighted,
       count(x) FILTER (w > 0) AS n_with_income, sum(db090) FILTER (w > 0) AS est_households,
       sum(w) FILTER (w > 0) AS est_people, est_people ^ 2 / sum(w * w) FILTER (w > 0) AS effective_n
FROM sampled_households
GROUP BY survey_year
