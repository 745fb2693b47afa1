-- uses: ranked_households
WITH means AS (
    SELECT survey_year, wavg(x, w) AS inc_mean, wavg(poor, w) AS pov, sum(w * gap) / sum(w) AS pov_gap,
           sum(w * gap * gap) / sum(w) AS pov_gap_sq
    FROM ranked_households
    GROUP BY ALL
)
SELECT survey_year, inc_mean,
       sqrt(sum(correction * (w * (x - inc_mean)) ^ 2)) / sum(w) * (min(x) < max(x))::INT AS se_inc_mean,
       inc_med, line AS pov_line, pov, pov_gap, pov_gap_sq,
       sqrt(sum(correction * (w * (poor - pov)) ^ 2)) / sum(w) AS se_pov,
       sqrt(sum(correction * (w * (gap - pov_gap)) ^ 2)) / sum(w) AS se_pov_gap,
       sqrt(sum(correction * (w * (gap * gap - pov_gap_sq)) ^ 2)) / sum(w) AS se_pov_gap_sq
FROM ranked_households JOIN means USING (survey_year)
GROUP BY ALL
