-- uses: ranked_households household_profile
WITH concepts AS (
    SELECT survey_year, w, line, unnest(['disposable', 'before_benefits', 'before_all_transfers']) AS income_concept,
           unnest([x, (vhrentaa - hh_tr) / hx240, (vhrentaa - hh_trp) / hx240]) AS z
    FROM ranked_households JOIN household_profile USING (survey_year, hh_id)
    WHERE hh_tr IS NOT NULL AND hh_trp IS NOT NULL
)
SELECT survey_year, income_concept, count(*) AS n_households, wavg(z, w) AS inc_mean, wavg((z < line)::INT, w) AS pov,
       sum(w * greatest(line - z, 0) / nullif(line, 0)) / sum(w) AS pov_gap,
       sum(w * z * balance) / nullif(sum(w) * sum(w * z), 0) AS gini
FROM (
    SELECT *, sum(w) OVER (concept ORDER BY z) - sum(w) OVER (concept ORDER BY z DESC) AS balance
    FROM concepts
    WINDOW concept AS (PARTITION BY survey_year, income_concept)
)
GROUP BY ALL
