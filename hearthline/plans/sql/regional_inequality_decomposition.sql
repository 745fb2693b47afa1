-- uses: ranked_households
WITH positive AS (
    SELECT *, sum(w * x) OVER place / sum(w) OVER place AS m, sum(w) OVER wave AS all_people,
           sum(w * x) OVER wave AS all_income
    FROM ranked_households
    WHERE x > 0
    WINDOW wave AS (PARTITION BY survey_year), place AS (PARTITION BY survey_year, region)
)
SELECT survey_year, region, sum(w / all_people) AS pop_share, sum(w * x / all_income) AS inc_share,
       if(min(x) = max(x), 0, wavg(x / m * ln(x / m), w)) AS theil, inc_share * theil AS within_part,
       inc_share * ln(inc_share / pop_share) AS between_part
FROM positive
GROUP BY survey_year, region
