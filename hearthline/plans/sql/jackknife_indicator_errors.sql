-- uses: ranked_households
WITH dropped AS (
    SELECT DISTINCT survey_year, unnest([-1, (hh_id % 20 + 20) % 20]) AS dropped FROM ranked_households
), ranked AS (
    SELECT survey_year, dropped, x, w,
           2 * sum(w::DECIMAL(28, 9)) OVER (kept ORDER BY x) >= sum(w::DECIMAL(28, 9)) OVER kept AS upper_half,
           sum(w) OVER (kept ORDER BY x) - sum(w) OVER (kept ORDER BY x DESC) AS balance
    FROM ranked_households JOIN dropped USING (survey_year)
    WHERE (hh_id % 20 + 20) % 20 <> dropped
    WINDOW kept AS (PARTITION BY survey_year, dropped)
), replicates AS (
    SELECT survey_year, dropped, unnest(['pov', 'gini']) AS indicator,
           unnest([wavg((x < line)::INT, w), sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0)]) AS value
    FROM (
        SELECT *, 0.6::DOUBLE * min(x) FILTER (upper_half) OVER (PARTITION BY survey_year, dropped) AS line
        FROM ranked
    )
    GROUP BY survey_year, dropped
)
SELECT survey_year, indicator, greatest(count(part.dropped), 1)::INT AS n_groups, whole.value AS estimate,
       CASE WHEN count(part.value) = n_groups
            THEN sqrt((n_groups - 1) / n_groups * sum((part.value - whole.value) ^ 2)) END AS se
FROM (FROM replicates WHERE dropped < 0) whole
LEFT JOIN (FROM replicates WHERE dropped >= 0) part USING (survey_year, indicator)
GROUP BY survey_year, indicator, whole.value
