-- uses: ranked_households household_profile
WITH balanced AS (
    SELECT *, sum(w) OVER (wave ORDER BY x) - sum(w) OVER (wave ORDER BY x DESC) AS balance
    FROM ranked_households JOIN household_profile USING (survey_year, hh_id)
    WHERE hh_tr IS NOT NULL AND hh_trp IS NOT NULL
    WINDOW wave AS (PARTITION BY survey_year)
), sources AS (
    SELECT survey_year, w, x, balance, unnest(['market', 'pensions', 'benefits']) AS source,
           unnest([hh_inc - hh_trp, hh_trp - hh_tr, hh_tr]) / hh_cunits AS z
    FROM balanced
)
SELECT survey_year, source, sum(w * z) / nullif(sum(w * x), 0) AS inc_share,
       sum(w * z * balance) / nullif(sum(w) * sum(w * z), 0) AS concentration,
       sum(w * z * balance) / nullif(sum(w) * sum(w * x), 0) AS contribution,
       sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0) AS gini,
       contribution - inc_share * gini AS marginal_effect
FROM sources
GROUP BY survey_year, source
