-- uses: registered_people
WITH known AS (
    SELECT survey_year, hh_id, avg(age) AS hh_mean_age, count(*) FILTER (age < 5) AS hh_n_lt5,
           count(*) FILTER (age BETWEEN 5 AND 14) AS hh_n_5_14, count(*) FILTER (age >= 65) AS hh_n_ge_65
    FROM registered_people
    GROUP BY ALL
    HAVING count(age) = count(*)
)
SELECT * FROM (SELECT DISTINCT survey_year, hh_id FROM registered_people) LEFT JOIN known USING (survey_year, hh_id)
