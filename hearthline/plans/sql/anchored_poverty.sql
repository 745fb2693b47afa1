-- uses: anchored_households
WITH judged AS (
    SELECT *, base_line * price_factor AS anchored_line, (x < anchored_line)::INT AS below FROM anchored_households
), rated AS (
    SELECT *, sum(w * below) OVER wave / sum(w) OVER wave AS rate FROM judged WINDOW wave AS (PARTITION BY survey_year)
)
SELECT survey_year, count(*) AS n_households, line AS pov_line, price_factor, anchored_line, wavg(poor, w) AS pov,
       max(rate) AS pov_anchored, sqrt(sum(correction * (w * (below - rate)) ^ 2)) / sum(w) AS se_pov_anchored
FROM rated
GROUP BY ALL
