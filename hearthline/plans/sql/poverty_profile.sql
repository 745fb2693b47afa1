-- uses: ranked_households household_table
WITH classified AS (
    SELECT survey_year, w, poor, unnest(['type', 'tenure', 'area', 'head_sex', 'head_educ']) AS dimension,
           unnest([
               hh_type,
               CASE 1 WHEN hh_house_own THEN 'own' WHEN hh_house_rent THEN 'rent' WHEN hh_house_free THEN 'free' END,
               CASE db100 WHEN 1 THEN 'dense' WHEN 2 THEN 'medium' WHEN 3 THEN 'sparse' END,
               CASE head_female WHEN 1 THEN 'female' WHEN 0 THEN 'male' END,
               CASE 1 WHEN head_educ_none THEN 'none' WHEN head_educ_prim THEN 'prim'
                      WHEN head_educ_sec_lo THEN 'sec_lo' WHEN head_educ_sec_hi THEN 'sec_hi'
                      WHEN head_educ_sup THEN 'sup' END
           ]) AS known
    FROM ranked_households JOIN household_table USING (survey_year, hh_id)
)
SELECT survey_year, dimension, coalesce(known, 'unknown') AS category, count(*) AS n_households,
       sum(w) / sum(sum(w)) OVER whole AS people_share, wavg(poor, w) AS pov,
       sum(w * poor) / nullif(sum(sum(w * poor)) OVER whole, 0) AS poor_share
FROM classified
GROUP BY survey_year, dimension, known
WINDOW whole AS (PARTITION BY survey_year, dimension)
