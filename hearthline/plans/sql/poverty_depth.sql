-- uses: households_in_deciles
WITH the_poor AS (
    SELECT survey_year, sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0) AS gini_poor
    FROM (
        SELECT *, sum(w) OVER (wave ORDER BY x) - sum(w) OVER (wave ORDER BY x DESC) AS balance
        FROM households_in_deciles
        WHERE x < line
        WINDOW wave AS (PARTITION BY survey_year)
    )
    GROUP BY ALL
)
SELECT survey_year, line AS pov_line, count(*) FILTER (x < line) AS n_poor,
       sum(w * greatest(line - x, 0) / nullif(line, 0)) / sum(w) AS pov_gap, gini_poor
FROM households_in_deciles LEFT JOIN the_poor USING (survey_year)
GROUP BY ALL
