-- uses: registered_people interviews
SELECT survey_year, indiv_id, hh_id, rb050 AS indiv_factor, rb080 AS birth_year, age, (rb090 = 2)::INT AS female,
       nullif(vrlowjob, 9) AS low_job, vreu2020 AS eu2020, (pb030 IS NULL)::INT AS child
FROM registered_people LEFT JOIN interviews USING (survey_year, indiv_id, hh_id)
