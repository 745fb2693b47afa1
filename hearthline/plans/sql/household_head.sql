-- uses: sampled_households adults activity_months
WITH traits AS (
    SELECT survey_year, hh_id, indiv_id AS head_id, COLUMNS('^(indiv_factor|birth_year|age|female)$') AS "head_\0",
           low_job AS hh_low_job, eu2020 AS hh_eu2020,
           COLUMNS('^(partner|bad_health|country_.*|nation_.*|educ_.*|never_worked|exper|white_collar)$') AS "head_\0"
    FROM adults
), shares AS (
    SELECT survey_year, indiv_id AS head_id, COLUMNS(* EXCLUDE (survey_year, indiv_id)) / 12 AS "head_\0"
    FROM activity_months
)
SELECT *
FROM (SELECT survey_year, hh_id, hb080 AS head_id FROM sampled_households)
LEFT JOIN traits USING (survey_year, hh_id, head_id)
LEFT JOIN shares USING (survey_year, head_id)
