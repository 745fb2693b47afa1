-- uses: yearly_poverty_report
SELECT survey_year, unnest(['pov', 'pov_gap', 'pov_gap_sq']) AS measure, unnest([pov, pov_gap, pov_gap_sq]) AS estimate
FROM yearly_poverty_report
