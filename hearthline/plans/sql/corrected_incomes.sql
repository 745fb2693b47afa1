-- The households that have an income x and a weight w after the corrections.
-- uses: apply_household_corrections
SELECT survey_year, hh_id, vhrentaa / nullif(hx240, 0) AS x, db090 * hx040 AS w
FROM apply_household_corrections
WHERE w > 0 AND x IS NOT NULL
