-- uses: activity_months
SELECT survey_year, floor(indiv_id / 100)::BIGINT AS hh_id,
       sum(COLUMNS(* EXCLUDE (survey_year, indiv_id))) / 12 AS "hh_\0"
FROM activity_months
GROUP BY ALL
