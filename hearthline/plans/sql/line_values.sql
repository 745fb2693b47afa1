-- Every listed line with every variable wanted from its file.
-- uses: listed_lines line_fields schema_coverage dictionary_variables
SELECT line_id, survey_year, rec_type, variable, data_type, c, i, d
FROM listed_lines
JOIN schema_coverage USING (survey_year, rec_type)
JOIN dictionary_variables USING (rec_type, variable)
LEFT JOIN line_fields USING (line_id, survey_year, rec_type, field_no)
