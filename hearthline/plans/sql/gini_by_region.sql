-- uses: ranked_households
SELECT survey_year, region,
       row_number() OVER (PARTITION BY survey_year ORDER BY min(sort_order) NULLS LAST)::INT AS row_no,
       count(*) AS n_households, sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0) AS gini
FROM (
    SELECT *, sum(w) OVER (place ORDER BY x) - sum(w) OVER (place ORDER BY x DESC) AS balance
    FROM ranked_households
    WINDOW place AS (PARTITION BY survey_year, region)
)
GROUP BY survey_year, region
