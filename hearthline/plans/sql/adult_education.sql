-- uses: interviews
SELECT survey_year, indiv_id,
       CASE WHEN survey_year >= 2021 THEN floor(pe041 / 100) WHEN survey_year >= 2014 THEN floor(pe040 / 100)
            WHEN pe040_f = -2 THEN 0 ELSE pe040 END::INT AS educ,
       (educ = 0)::INT AS educ_none, (educ = 1)::INT AS educ_prim, (educ = 2)::INT AS educ_sec_lo,
       (educ IN (3, 4))::INT AS educ_sec_hi, (educ = 5)::INT AS educ_sup
FROM interviews
