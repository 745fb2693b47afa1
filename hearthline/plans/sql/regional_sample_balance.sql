-- uses: sampled_households
SELECT survey_year, region, count(*) AS n_households,
       count(*) / sum(count(*)) OVER wave AS sample_share, sum(db090) / sum(sum(db090)) OVER wave AS population_share,
       (sum(sum(db090)) OVER wave / sum(count(*)) OVER wave) / avg(db090) AS oversampling,
       max(db090) / sum(db090) AS heaviest_share, 1 + var_pop(db090) / avg(db090) ^ 2 AS weighting_effect
FROM sampled_households
WHERE db090 > 0
GROUP BY survey_year, region
WINDOW wave AS (PARTITION BY survey_year)
