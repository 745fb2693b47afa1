-- A household is paid if raising all poorer ones to its income would leave part of the budget.
-- uses: ranked_households
WITH counted AS (
    SELECT survey_year, x, w, db090 * hx240 AS units, 0.01::DOUBLE * sum(db090 * vhrentaa) OVER wave AS budget,
           x * sum(db090 * hx240) OVER rising - sum(db090 * vhrentaa) OVER rising AS cost,
           2 * sum(w::DECIMAL(28, 9)) OVER rising >= sum(w::DECIMAL(28, 9)) OVER wave AS is_upper_half,
           sum(w) OVER rising - sum(w) OVER (wave ORDER BY x DESC) AS balance
    FROM ranked_households
    WHERE db090 > 0 AND hx240 > 0
    WINDOW wave AS (PARTITION BY survey_year), rising AS (PARTITION BY survey_year ORDER BY x)
), floors AS (
    SELECT survey_year, 0.6::DOUBLE * min(x) FILTER (is_upper_half) AS pov_line,
           (max(budget) + sum(units * x) FILTER (cost < budget)) / sum(units) FILTER (cost < budget AND budget > 0)
               AS guarantee
    FROM counted
    GROUP BY ALL
)
SELECT survey_year, max(budget) AS budget, guarantee, count(*) FILTER (x < guarantee) AS n_recipients, pov_line,
       wavg((x < pov_line)::INT, w) AS pov_before, wavg((y < pov_line)::INT, w) AS pov_after,
       wavg(greatest(pov_line - x, 0), w) / nullif(pov_line, 0) AS gap_before,
       wavg(greatest(pov_line - y, 0), w) / nullif(pov_line, 0) AS gap_after,
       sum(w * x * balance) / nullif(sum(w) * sum(w * x), 0) AS gini_before,
       sum(w * y * balance) / nullif(sum(w) * sum(w * y), 0) AS gini_after
FROM (SELECT *, greatest(x, guarantee) AS y FROM counted JOIN floors USING (survey_year))
GROUP BY survey_year, guarantee, pov_line
