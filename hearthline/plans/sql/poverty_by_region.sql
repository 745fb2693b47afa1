-- uses: ranked_households
WITH ranked AS (
    SELECT *, 2 * sum(w::DECIMAL(28, 9)) OVER (place ORDER BY x) >= sum(w::DECIMAL(28, 9)) OVER place AS upper_half,
           sum(w * poor) OVER place / sum(w) OVER place AS m
    FROM ranked_households
    WINDOW place AS (PARTITION BY survey_year, region)
), lines AS (
    SELECT *, 0.6::DOUBLE * min(x) FILTER (upper_half) OVER (PARTITION BY survey_year, region) AS own_line FROM ranked
)
SELECT survey_year, region, count(*) AS n_households, wavg(poor, w) AS pov,
       sqrt(sum(correction * (w * (poor - m)) ^ 2)) / sum(w) AS se_pov, own_line,
       wavg((x < own_line)::INT, w) AS pov_own
FROM lines
GROUP BY ALL
