-- uses: households_in_deciles
SELECT survey_year, region, count(*) AS n_households, wavg((decile = 1)::INT, w) AS d1_share
FROM households_in_deciles
WHERE decile IS NOT NULL
GROUP BY ALL
