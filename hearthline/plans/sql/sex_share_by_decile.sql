-- uses: households_in_deciles sex_age_composition
WITH totals AS (
    SELECT survey_year, decile, sum(db090 * coalesce(women, 0)) AS f, sum(db090 * coalesce(men, 0)) AS m
    FROM households_in_deciles LEFT JOIN sex_age_composition USING (survey_year, hh_id)
    GROUP BY ALL
)
SELECT survey_year, decile, f / nullif(sum(f) OVER wave, 0) AS women_prop, m / nullif(sum(m) OVER wave, 0) AS men_prop
FROM totals
WINDOW wave AS (PARTITION BY survey_year)
