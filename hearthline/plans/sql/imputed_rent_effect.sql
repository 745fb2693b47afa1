-- uses: ranked_households housing_tenure
WITH ranked AS (
    SELECT survey_year, hh_id, w, x, vhrentaaia / hx240 AS z, w::DECIMAL(28, 9) AS exact,
           2 * sum(exact) OVER (wave ORDER BY x) >= sum(exact) OVER wave AS upper_x,
           2 * sum(exact) OVER (wave ORDER BY z) >= sum(exact) OVER wave AS upper_z
    FROM ranked_households
    WHERE vhrentaaia IS NOT NULL
    WINDOW wave AS (PARTITION BY survey_year)
), lines AS (
    SELECT survey_year, 0.6::DOUBLE * min(x) FILTER (upper_x) AS line_cash,
           0.6::DOUBLE * min(z) FILTER (upper_z) AS line_rent
    FROM ranked
    GROUP BY ALL
)
SELECT survey_year,
       CASE 1 WHEN hh_house_own THEN 'own' WHEN hh_house_rent THEN 'rent' WHEN hh_house_free THEN 'free'
              ELSE 'unknown' END AS tenure,
       count(*) AS n_households, line_cash, line_rent,
       wavg((x < line_cash)::INT, w) AS pov_cash, wavg((z < line_rent)::INT, w) AS pov_rent,
       wavg((x < line_cash AND z >= line_rent)::INT, w) AS leaving,
       wavg((x >= line_cash AND z < line_rent)::INT, w) AS entering
FROM ranked JOIN lines USING (survey_year) JOIN housing_tenure USING (survey_year, hh_id)
GROUP BY ALL
