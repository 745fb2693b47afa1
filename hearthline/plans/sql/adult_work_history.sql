-- uses: interviews
SELECT survey_year, indiv_id, if(survey_year < 2021, pl015 = 2, pl016 = 1)::INT AS never_worked,
       CASE never_worked WHEN 1 THEN 0 WHEN 0 THEN pl200 END AS exper,
       (CASE WHEN survey_year >= 2021 THEN coalesce(pl051a, pl051b) WHEN survey_year >= 2011 THEN pl051 ELSE pl050 END
        BETWEEN 10 AND 39)::INT AS white_collar
FROM interviews
