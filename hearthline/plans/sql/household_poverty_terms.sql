-- uses: sampled_households ranked_households
SELECT survey_year, hh_id, x AS inc_cu, vhrentaa / nullif(hx040, 0) AS inc_pc, inc_med, line AS pov_line,
       (x < line)::INT AS pov, greatest(line - x, 0) * pov / nullif(line, 0) AS pov_gap, pov_gap ^ 2 AS pov_gap_sq
FROM sampled_households
LEFT JOIN (SELECT DISTINCT survey_year, inc_med, line FROM ranked_households) USING (survey_year)
