-- uses: households_in_deciles household_head
WITH totals AS (
    SELECT survey_year,
           CASE 1 WHEN head_country_home THEN 'home' WHEN head_country_eu THEN 'eu'
                  WHEN head_country_other THEN 'other' ELSE 'unknown' END AS origin,
           decile, count(*) AS n_households, sum(w) AS people
    FROM households_in_deciles JOIN household_head USING (survey_year, hh_id)
    WHERE decile IS NOT NULL
    GROUP BY ALL
)
SELECT *, people / sum(people) OVER (PARTITION BY survey_year, origin) AS share_of_origin,
       people / sum(people) OVER (PARTITION BY survey_year, decile) AS share_of_decile
FROM totals
