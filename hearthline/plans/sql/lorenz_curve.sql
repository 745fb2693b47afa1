-- uses: ranked_households
SELECT survey_year, hh_id, x AS inc_cu, sum(w) OVER so_far AS cum_weight,
       (sum(w) OVER so_far - w / 2) / sum(w) OVER wave AS pop_share,
       sum(w * x) OVER so_far / nullif(sum(w * x) OVER wave, 0) AS inc_share
FROM ranked_households
WINDOW wave AS (PARTITION BY survey_year), so_far AS (PARTITION BY survey_year ORDER BY x, hh_id)
