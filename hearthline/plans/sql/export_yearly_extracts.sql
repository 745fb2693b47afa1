-- uses: household_table_checks
SELECT survey_year, coalesce(n_rows, 0) AS n_rows, coalesce(n_null_cells, 0) AS n_null_cells, total_weight, total_income
FROM (SELECT range::INT AS survey_year FROM range(2004, 2025)) LEFT JOIN household_table_checks USING (survey_year)
