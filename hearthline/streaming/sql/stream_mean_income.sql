-- uses: ranked_households
SELECT survey_year, count(*) AS n_households, sum(w) AS people, wavg(x, w) AS inc_mean
FROM ranked_households
GROUP BY ALL
