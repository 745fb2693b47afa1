-- uses: ranked_households registered_people
SELECT survey_year, CASE rb090 WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sex,
       CASE WHEN age < 0 THEN NULL WHEN age < 16 THEN 'age_15' WHEN age < 30 THEN 'age_16_29'
            WHEN age < 45 THEN 'age_30_44' WHEN age < 65 THEN 'age_45_64' WHEN age < 90 THEN 'age_65' END AS age_band,
       count(*) AS n_people, sum(rb050) AS people, wavg(poor, rb050) AS pov
FROM registered_people JOIN ranked_households USING (survey_year, hh_id)
WHERE rb050 > 0
GROUP BY ALL
