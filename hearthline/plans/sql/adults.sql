-- uses: interviews individuals adult_origin_and_family adult_education adult_work_history
SELECT * EXCLUDE (child)
FROM (SELECT survey_year, indiv_id, hh_id, pb040 AS adult_factor FROM interviews)
LEFT JOIN individuals USING (survey_year, indiv_id, hh_id)
JOIN adult_origin_and_family USING (survey_year, indiv_id)
JOIN adult_education USING (survey_year, indiv_id)
JOIN adult_work_history USING (survey_year, indiv_id)
