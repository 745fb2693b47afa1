-- uses: ranked_households household_head
WITH origins AS (
    SELECT *, CASE 1 WHEN head_country_home THEN 'home' WHEN head_country_eu THEN 'eu'
                     WHEN head_country_other THEN 'other' ELSE 'unknown' END AS origin
    FROM ranked_households JOIN household_head USING (survey_year, hh_id)
), means AS (
    SELECT survey_year, origin, wavg(poor, w) AS pov, sum(w * gap) / sum(w) AS pov_gap FROM origins GROUP BY ALL
)
SELECT survey_year, origin, count(*) AS n_households, pov, pov_gap,
       sqrt(sum(correction * (w * (poor - pov)) ^ 2)) / sum(w) AS se_pov,
       sqrt(sum(correction * (w * (gap - pov_gap)) ^ 2)) / sum(w) AS se_pov_gap
FROM origins JOIN means USING (survey_year, origin)
GROUP BY ALL
