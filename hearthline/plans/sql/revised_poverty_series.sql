-- uses: ranked_households corrected_incomes
WITH ranked AS (
    SELECT *, 2 * sum(w::DECIMAL(28, 9)) OVER (wave ORDER BY x) >= sum(w::DECIMAL(28, 9)) OVER wave AS upper_half
    FROM corrected_incomes
    WINDOW wave AS (PARTITION BY survey_year)
), revised AS (
    SELECT *, 0.6::DOUBLE * min(x) FILTER (upper_half) OVER (PARTITION BY survey_year) AS line, (x < line)::INT AS poor
    FROM ranked
)
SELECT survey_year, count(b.w) AS n_before, count(a.w) AS n_after,
       max(b.line) AS line_before, max(a.line) AS line_after,
       sum(b.w * b.poor) / sum(b.w) AS pov_before, sum(a.w * a.poor) / sum(a.w) AS pov_after,
       count(*) FILTER (a.poor <> b.poor) AS n_reclassified
FROM ranked_households b FULL JOIN revised a USING (survey_year, hh_id)
GROUP BY ALL
