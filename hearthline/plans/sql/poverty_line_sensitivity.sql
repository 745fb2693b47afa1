-- uses: ranked_households
WITH lines AS (
    SELECT survey_year, w, correction, line_pct, line_pct / 100 * inc_med AS pov_line, (x < pov_line)::INT AS below
    FROM (SELECT *, unnest([40, 50, 60, 70]) AS line_pct FROM ranked_households)
), rates AS (
    SELECT survey_year, line_pct, wavg(below, w) AS pov FROM lines GROUP BY ALL
)
SELECT survey_year, line_pct, pov_line, pov, sqrt(sum(correction * (w * (below - pov)) ^ 2)) / sum(w) AS se_pov
FROM lines JOIN rates USING (survey_year, line_pct)
GROUP BY ALL
