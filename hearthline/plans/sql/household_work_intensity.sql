-- uses: activity_calendar registered_people
WITH working_age AS (
    SELECT survey_year, hh_id, count(*) FILTER (activity_code BETWEEN 1 AND 4) AS worked,
           count(activity_code) AS possible
    FROM activity_calendar JOIN registered_people USING (survey_year, indiv_id)
    WHERE age BETWEEN 18 AND 59
    GROUP BY survey_year, hh_id, indiv_id, age
    HAVING age >= 25 OR count(*) FILTER (activity_code = if(survey_year < 2009, 7, 6)) < 7
)
SELECT survey_year, hh_id, count(*) AS n_working_age, sum(worked)::BIGINT AS months_worked,
       sum(possible)::BIGINT AS months_possible, months_worked / nullif(months_possible, 0) AS intensity,
       CASE WHEN months_possible > 0 THEN 5 * months_worked < months_possible END AS low_intensity
FROM working_age
GROUP BY survey_year, hh_id
