-- uses: registered_people interviews
SELECT survey_year, indiv_id, hh_id, rb050 AS indiv_factor, rb080 AS birth_year, rb090 AS sex_code,
       rb220 AS father_id, rb230 AS mother_id
FROM registered_people ANTI JOIN interviews USING (survey_year, indiv_id)
