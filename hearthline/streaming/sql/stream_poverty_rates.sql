-- uses: ranked_households corrected_incomes
SELECT survey_year, line AS pov_line, count(w) AS n_households, coalesce(sum(w), 0) AS people,
       sum(w * (x < line)::INT) / sum(w) AS pov
FROM (SELECT DISTINCT survey_year, line FROM ranked_households) LEFT JOIN corrected_incomes USING (survey_year)
GROUP BY ALL
