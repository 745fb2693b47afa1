-- uses: registered_people interviews
WITH codes AS (
    SELECT *, if(survey_year < 2021, pb210, rb280) AS country, if(survey_year < 2021, pb220a, rb290) AS nation
    FROM interviews LEFT JOIN registered_people USING (survey_year, indiv_id, hh_id)
)
SELECT survey_year, indiv_id, (pb190 = 2 OR pb200 = 1 OR pb200 = 2)::INT AS partner,
       (ph010 BETWEEN 4 AND 5)::INT AS bad_health,
       (country = 1)::INT AS country_home, (country = 2)::INT AS country_eu, (country > 2)::INT AS country_other,
       (nation = 1)::INT AS nation_home, (nation = 2)::INT AS nation_eu, (nation > 2)::INT AS nation_other
FROM codes
