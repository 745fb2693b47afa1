-- uses: sampled_households
WITH ranked AS (
    SELECT survey_year, vhrentaa / hx040 AS y,
           10 * sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year ORDER BY y) AS tenfold,
           sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year) AS total
    FROM sampled_households
    WHERE w > 0 AND vhrentaa IS NOT NULL
)
SELECT survey_year, min(y) AS q0, min(y) FILTER (tenfold >= total) AS q10,
       min(y) FILTER (tenfold >= 2 * total) AS q20, min(y) FILTER (tenfold >= 3 * total) AS q30,
       min(y) FILTER (tenfold >= 4 * total) AS q40, min(y) FILTER (tenfold >= 5 * total) AS q50,
       min(y) FILTER (tenfold >= 6 * total) AS q60, min(y) FILTER (tenfold >= 7 * total) AS q70,
       min(y) FILTER (tenfold >= 8 * total) AS q80, min(y) FILTER (tenfold >= 9 * total) AS q90, max(y) AS q100
FROM ranked
GROUP BY ALL
