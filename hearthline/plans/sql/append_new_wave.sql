-- uses: household_table_checks
SELECT survey_year, survey_year = max(survey_year) OVER () AS is_new, n_rows, n_null_cells, total_income
FROM household_table_checks
