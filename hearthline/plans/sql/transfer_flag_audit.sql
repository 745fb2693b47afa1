-- uses: sampled_households
SELECT survey_year, hh_id, hy022_f, hy023_f, hy020 - hy023 AS trp_plain,
       CASE WHEN hy022_f = '0' THEN 0 WHEN hy022_f IS NOT NULL THEN trp_plain END AS trp_default,
       CASE WHEN hy023_f = '0' THEN 0 WHEN hy023_f IS NOT NULL THEN trp_plain END AS trp_own
FROM sampled_households
WHERE trp_plain IS DISTINCT FROM trp_default OR trp_default IS DISTINCT FROM trp_own
