-- uses: registered_people
WITH RECURSIVE links AS (
    SELECT a.survey_year, a.indiv_id AS one, b.indiv_id AS other
    FROM registered_people a JOIN registered_people b USING (survey_year, hh_id)
    WHERE b.indiv_id IN (a.rb220, a.rb230, a.rb240) OR a.indiv_id IN (b.rb220, b.rb230, b.rb240)
), reached AS (
    SELECT survey_year, indiv_id, hh_id, indiv_id AS one FROM registered_people
    UNION
    SELECT survey_year, indiv_id, hh_id, other FROM reached JOIN links USING (survey_year, one)
), members AS (
    SELECT survey_year, indiv_id, hh_id, min(one) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
)
SELECT *, count(DISTINCT family_id) OVER (PARTITION BY survey_year, hh_id) AS n_families FROM members
