-- The households with an income and a weight, their decile, and their year's frequency-rule line.
-- uses: ranked_households income_decile_limits
WITH limits AS (SELECT survey_year, list(income_limit ORDER BY limit_no) AS q FROM income_decile_limits GROUP BY ALL)
SELECT survey_year, hh_id, region, db090, x, w, 0.6::DOUBLE * q[6] AS line,
       CASE WHEN x BETWEEN q[1] AND q[11] THEN 1 + len([b FOR b IN q[2:] IF b < x]) END::INT AS decile
FROM ranked_households JOIN limits USING (survey_year)
