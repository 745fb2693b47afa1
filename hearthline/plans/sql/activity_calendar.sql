-- uses: interviews
WITH codes AS (
    SELECT survey_year, indiv_id, generate_subscripts(months, 1)::INT AS month_no, unnest(months) AS activity_code
    FROM interviews
)
SELECT *, CASE WHEN activity_code BETWEEN 1 AND 5
               THEN ['wage_full', 'wage_part', 'self_full', 'self_part', 'unem'][activity_code]
               WHEN activity_code = if(survey_year < 2009, 6, 7) THEN 'retired'
               WHEN activity_code BETWEEN 6 AND if(survey_year < 2009, 9, 11) THEN 'other_inactive' END AS activity
FROM codes
