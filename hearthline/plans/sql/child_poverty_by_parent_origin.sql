-- uses: ranked_households registered_people interviews
WITH births AS (
    SELECT survey_year, indiv_id, pb210 AS code FROM interviews WHERE survey_year < 2021 AND pb210 >= 1
    UNION ALL
    SELECT survey_year, indiv_id, rb280 FROM registered_people WHERE survey_year >= 2021 AND rb280 >= 1
)
SELECT child.survey_year,
       CASE WHEN coalesce(father.code, mother.code) IS NULL THEN 'unknown'
            WHEN greatest(father.code, mother.code) = 1 THEN 'home'
            WHEN least(father.code, mother.code) > 1 THEN 'abroad' ELSE 'mixed' END AS parent_origin,
       count(*) AS n_children, sum(rb050) AS people, wavg(poor, rb050) AS pov
FROM registered_people child
JOIN ranked_households USING (survey_year, hh_id)
LEFT JOIN births father ON father.survey_year = child.survey_year AND father.indiv_id = rb220
LEFT JOIN births mother ON mother.survey_year = child.survey_year AND mother.indiv_id = rb230
WHERE age BETWEEN 0 AND 17 AND rb050 > 0
GROUP BY ALL
