-- uses: ranked_households registered_people
WITH people AS (
    SELECT survey_year, region, hh_id, rb050, poor,
           CASE WHEN age < 0 THEN NULL WHEN age < 16 THEN 'age_15' WHEN age < 30 THEN 'age_16_29'
                WHEN age < 45 THEN 'age_30_44' WHEN age < 65 THEN 'age_45_64' WHEN age < 90 THEN 'age_65'
           END AS age_band,
           count(DISTINCT hh_id) OVER (PARTITION BY survey_year, region) AS n_drawn
    FROM registered_people JOIN ranked_households USING (survey_year, hh_id)
    WHERE rb050 > 0
), rated AS (
    SELECT *, sum(rb050 * poor) OVER band / sum(rb050) OVER band AS pov
    FROM people
    WINDOW band AS (PARTITION BY survey_year, age_band)
), homes AS (
    SELECT survey_year, age_band, region, n_drawn, hh_id, max(pov) AS pov, count(*) AS n_people, sum(rb050) AS w,
           sum(rb050 * (poor - pov)) AS z
    FROM rated
    GROUP BY ALL
), strata AS (
    SELECT survey_year, age_band, max(pov) AS pov, sum(n_people) AS n_people, count(*) AS n_households, sum(w) AS w,
           if(n_drawn > 1, (n_drawn * sum(z * z) - sum(z) ^ 2) / (n_drawn - 1), 0) AS squares
    FROM homes
    GROUP BY survey_year, age_band, region, n_drawn
), bands AS (
    SELECT survey_year, age_band, sum(n_people)::BIGINT AS n_people, sum(n_households)::BIGINT AS n_households,
           max(pov) AS pov, sqrt(greatest(sum(squares), 0)) / sum(w) AS se
    FROM strata
    GROUP BY ALL
)
SELECT *, se * se * (n_people - 1) / nullif(pov * (1 - pov), 0) AS design_effect FROM bands
