-- uses: sampled_households sex_age_composition income_decile_limits
WITH limits AS (SELECT survey_year, list(income_limit ORDER BY limit_no) AS q FROM income_decile_limits GROUP BY ALL)
SELECT survey_year, hh_id, hx040 AS people, hx240 AS cunits, db090 AS weight, vhrentaa AS ydisp_hh,
       vhrentaaia AS ydisp_ir_hh, x AS ydisp_cu, vhrentaaia / nullif(hx240, 0) AS ydisp_ir_cu,
       members.* EXCLUDE (survey_year, hh_id), region,
       CASE WHEN x BETWEEN q[1] AND q[11] THEN 1 + len([b FOR b IN q[2:] IF b < x]) END::INT AS decile,
       ceil(decile / 2)::INT AS quintile
FROM sampled_households
LEFT JOIN sex_age_composition members USING (survey_year, hh_id)
LEFT JOIN limits USING (survey_year)
