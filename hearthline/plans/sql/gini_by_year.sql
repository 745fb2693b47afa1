-- In the sum of differences, an income is added once per weight below it and subtracted once per weight above it.
-- uses: ranked_households
SELECT survey_year, count(*) AS n_households, sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0) AS gini
FROM (
    SELECT *, sum(w) OVER (wave ORDER BY x) - sum(w) OVER (wave ORDER BY x DESC) AS balance
    FROM ranked_households
    WINDOW wave AS (PARTITION BY survey_year)
)
GROUP BY ALL
