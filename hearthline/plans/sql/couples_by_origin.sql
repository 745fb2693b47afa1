-- uses: registered_people interviews adult_education
WITH people AS (
    SELECT survey_year, indiv_id, r.hh_id, rb240, rb050, educ, if(survey_year < 2021, pb210, rb280) AS country
    FROM registered_people r
    LEFT JOIN interviews USING (survey_year, indiv_id)
    LEFT JOIN adult_education USING (survey_year, indiv_id)
    WHERE rb050 > 0
), pairs AS (
    SELECT survey_year, (a.rb050 + b.rb050) / 2 AS w, (a.educ = b.educ)::INT AS same,
           CASE WHEN a.country = 1 AND b.country = 1 THEN 'home' WHEN a.country > 1 AND b.country > 1 THEN 'abroad'
                WHEN a.country >= 1 AND b.country >= 1 THEN 'mixed' ELSE 'unknown' END AS origin
    FROM people a JOIN people b USING (survey_year, hh_id)
    WHERE a.rb240 = b.indiv_id AND b.rb240 = a.indiv_id AND a.indiv_id < b.indiv_id
)
SELECT survey_year, origin, count(*) AS n_couples, sum(w) AS couples,
       sum(w * same) / sum(w) FILTER (same IS NOT NULL) AS same_educ,
       sum(w) / sum(sum(w)) OVER (PARTITION BY survey_year) AS couples_share
FROM pairs
GROUP BY survey_year, origin
