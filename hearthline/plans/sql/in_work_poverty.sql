-- uses: ranked_households registered_people interviews activity_months
SELECT survey_year,
       CASE WHEN wage_full + wage_part + self_full + self_part >= 7 THEN 'working' WHEN unem >= 7 THEN 'unem'
            WHEN retired >= 7 THEN 'retired' WHEN other_inactive >= 7 THEN 'other_inactive'
            ELSE 'mixed' END AS main_activity,
       CASE rb090 WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sex,
       count(*) AS n_adults, sum(pb040) AS people, wavg(poor, pb040) AS pov
FROM interviews
JOIN activity_months USING (survey_year, indiv_id)
JOIN ranked_households USING (survey_year, hh_id)
LEFT JOIN registered_people USING (survey_year, indiv_id)
WHERE pb040 > 0
GROUP BY ALL
