-- uses: sampled_households
SELECT survey_year, hh_id,
       if(survey_year < 2011, hh020 = 1, hh021 IN (1, 2))::INT AS hh_house_own,
       if(survey_year < 2011, hh020 IN (2, 3), hh021 IN (3, 4))::INT AS hh_house_rent,
       if(survey_year < 2011, hh020 = 4, hh021 = 5)::INT AS hh_house_free,
       if(survey_year < 2011, hh020 = 1 AND if(survey_year < 2008, hs010_f, hs011_f) <> -2, hh021 = 1)::INT
           AS hh_mortgage
FROM sampled_households
