-- uses: adults
WITH traits AS (
    SELECT survey_year, hh_id, female AS n_female, educ_none, educ_prim, educ_sec_lo, educ_sec_hi, educ_sup, bad_health,
           never_worked, white_collar
    FROM adults
)
SELECT survey_year, hh_id,
       CASE WHEN count(COLUMNS(* EXCLUDE (survey_year, hh_id))) = count(*)
            THEN sum(COLUMNS(* EXCLUDE (survey_year, hh_id))) END::BIGINT AS "hh_\0"
FROM traits
GROUP BY ALL
