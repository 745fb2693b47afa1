-- uses: households_in_deciles sex_age_composition
WITH weights AS (
    SELECT *, (x < line)::INT AS poor, db090 * women AS f, db090 * men AS m
    FROM households_in_deciles LEFT JOIN sex_age_composition USING (survey_year, hh_id)
)
SELECT survey_year, wavg(x, w) AS mean_all, sum(f * x) / nullif(sum(f), 0) AS mean_women,
       sum(m * x) / nullif(sum(m), 0) AS mean_men, line AS pov_line, wavg(poor, w) AS rate_all,
       sum(f * poor) / nullif(sum(f), 0) AS rate_women, sum(m * poor) / nullif(sum(m), 0) AS rate_men
FROM weights
GROUP BY ALL
