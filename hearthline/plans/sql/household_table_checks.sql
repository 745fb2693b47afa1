-- Control totals of the household table by year.
-- uses: household_table
SELECT survey_year, count(*) AS n_rows, sum(list_sum([*COLUMNS('_is_null$')]))::BIGINT AS n_null_cells,
       sum(hh_weight) AS total_weight, sum(hh_inc) AS total_income
FROM (SELECT survey_year, hh_weight, hh_inc, (COLUMNS(*) IS NULL)::INT AS "\0_is_null" FROM household_table)
GROUP BY ALL
