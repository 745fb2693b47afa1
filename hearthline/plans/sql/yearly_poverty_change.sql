-- uses: yearly_poverty_report
WITH series AS (
    SELECT survey_year, unnest(['inc_mean', 'pov', 'pov_gap', 'pov_gap_sq']) AS measure,
           unnest([inc_mean, pov, pov_gap, pov_gap_sq]) AS estimate,
           unnest([se_inc_mean, se_pov, se_pov_gap, se_pov_gap_sq]) AS se
    FROM yearly_poverty_report
)
SELECT this.survey_year, this.measure, prev.survey_year AS prev_year, this.estimate,
       this.estimate - prev.estimate AS difference, sqrt(this.se ^ 2 + prev.se ^ 2) AS se_difference,
       difference / nullif(se_difference, 0) AS z, abs(z) > 1.96 AS significant
FROM series this ASOF JOIN series prev ON this.measure = prev.measure AND this.survey_year > prev.survey_year
