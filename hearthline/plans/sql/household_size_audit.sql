-- uses: registered_people
WITH counted AS (
    SELECT hb010 AS survey_year, hb030 AS hh_id, hx040 AS stated_size, count(indiv_id) AS n_members,
           hx240 AS stated_units,
           CASE WHEN n_members > 0 AND count(age) = n_members
                THEN 0.5 + 0.5 * count(*) FILTER (age >= 14) + 0.3 * count(*) FILTER (age < 14) END::DOUBLE AS units
    FROM (SELECT DISTINCT * FROM hh_detail) LEFT JOIN registered_people r ON hb010 = r.survey_year AND hb030 = r.hh_id
    GROUP BY hb010, hb030, hx040, hx240
)
SELECT *, stated_size IS DISTINCT FROM n_members AS size_differs,
       CASE WHEN units IS NOT NULL THEN stated_units IS NULL OR abs(stated_units - units) > 0.01 END AS units_differ
FROM counted
WHERE size_differs OR units_differ
