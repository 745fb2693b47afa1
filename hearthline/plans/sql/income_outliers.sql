-- uses: ranked_households
WITH positive AS (
    SELECT survey_year, x, sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year ORDER BY x) AS so_far,
           sum(w::DECIMAL(28, 9)) OVER (PARTITION BY survey_year) AS total
    FROM ranked_households
    WHERE x > 0
), quartiles AS (
    SELECT survey_year, min(x) FILTER (4 * so_far >= total) AS q1, min(x) FILTER (4 * so_far >= 3 * total) AS q3
    FROM positive
    GROUP BY ALL
), totals AS (
    SELECT survey_year, sum(w) AS people, sum(w * x) AS income FROM ranked_households GROUP BY ALL
)
SELECT survey_year, hh_id, x AS inc_cu, q1 / (q3 / q1) ^ 3 AS low_fence, q3 * (q3 / q1) ^ 3 AS high_fence,
       income / people - (income - w * x) / (people - w) AS effect_on_mean
FROM ranked_households JOIN quartiles USING (survey_year) JOIN totals USING (survey_year)
WHERE x < low_fence OR x > high_fence
