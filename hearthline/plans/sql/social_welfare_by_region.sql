-- uses: ranked_households
SELECT survey_year, region, wavg(x, w) AS inc_mean,
       inc_mean * (1 - sum(w * x * balance) / (sum(w) * sum(w * x))) AS sen_welfare,
       wavg(sqrt(x), w) ^ 2 AS ede_half, exp(wavg(ln(x), w)) AS ede_one, sum(w) / sum(w / x) AS ede_two
FROM (
    SELECT *, sum(w) OVER (place ORDER BY x) - sum(w) OVER (place ORDER BY x DESC) AS balance
    FROM ranked_households
    WHERE x > 0
    WINDOW place AS (PARTITION BY survey_year, region)
)
GROUP BY survey_year, region
