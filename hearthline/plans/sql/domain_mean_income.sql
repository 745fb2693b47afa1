-- uses: ranked_households
SELECT survey_year, region, db100 AS area, count(*) AS n_households, wavg(x, w) AS inc_mean,
       sqrt(sum(correction * (w * (x - m)) ^ 2)) / sum(w) * (min(x) < max(x))::INT AS se_inc_mean
FROM (
    SELECT *, sum(w * x) OVER place / sum(w) OVER place AS m
    FROM ranked_households
    WINDOW place AS (PARTITION BY survey_year, region, db100)
)
GROUP BY ALL
