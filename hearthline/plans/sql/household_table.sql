-- uses: household_profile housing_tenure household_adult_counts household_ages household_head household_activity
SELECT *
FROM household_profile
JOIN housing_tenure USING (survey_year, hh_id)
LEFT JOIN household_adult_counts USING (survey_year, hh_id)
LEFT JOIN household_ages USING (survey_year, hh_id)
JOIN household_head USING (survey_year, hh_id)
LEFT JOIN household_activity USING (survey_year, hh_id)
