-- The households with an income and a weight, the weight at or below each, and their year's step-rule line.
-- uses: sampled_households
WITH ranked AS (
    SELECT *, sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year ORDER BY x) AS cum_w,
           sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year) AS total_w
    FROM sampled_households
    WHERE w > 0 AND x IS NOT NULL
), medians AS (
    SELECT *, min(x) FILTER (2 * cum_w >= total_w) OVER (PARTITION BY survey_year) AS inc_med FROM ranked
)
SELECT *, 0.6::DOUBLE * inc_med AS line, (x < line)::INT AS poor, poor * (line - x) / nullif(line, 0) AS gap,
       n / nullif(n - 1, 0) AS correction
FROM medians
