-- uses: ranked_households income_decile_limits
WITH medians AS (
    SELECT survey_year, 'frequency' AS median_rule, income_limit AS m FROM income_decile_limits WHERE limit_no = 5
    UNION ALL
    SELECT DISTINCT survey_year, 'step', inc_med FROM ranked_households
    UNION ALL
    SELECT survey_year, 'unweighted', median(x) FROM ranked_households GROUP BY ALL
)
SELECT survey_year, median_rule, m AS inc_med, 0.6::DOUBLE * m AS pov_line,
       wavg((x < 0.6::DOUBLE * m)::INT, w) AS pov_rate
FROM ranked_households JOIN medians USING (survey_year)
GROUP BY survey_year, median_rule, m
