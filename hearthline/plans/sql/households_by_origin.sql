-- The households with an income and a weight, with all their harmonised columns and their head's origin.
-- uses: ranked_households household_table
SELECT *, CASE 1 WHEN head_country_home THEN 'home' WHEN head_country_eu THEN 'eu'
                 WHEN head_country_other THEN 'other' ELSE 'unknown' END AS origin
FROM ranked_households JOIN household_table USING (survey_year, hh_id)
