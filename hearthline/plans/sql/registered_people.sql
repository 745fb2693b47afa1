-- The distinct rows of the person register, with the values that several jobs derive from them.
SELECT DISTINCT *, rb010 AS survey_year, rb030 AS indiv_id, floor(rb030 / 100)::BIGINT AS hh_id, rb010 - rb080 AS age
FROM person_register
