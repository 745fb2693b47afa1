-- uses: household_profile
WITH households AS (
    SELECT survey_year, hh_id, hh_weight * hh_size AS w, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY survey_year) AS n_in_year, hh_inc / nullif(hh_cunits, 0) AS inc_cu,
           hh_tr / nullif(hh_cunits, 0) AS tr_cu, hh_trp / nullif(hh_cunits, 0) AS trp_cu, hh_arope, hh_matdep
    FROM household_profile
), cells AS (
    SELECT *, sum(w * v) OVER cell / sum(w) OVER cell AS mean
    FROM (FROM households WHERE w > 0 AND inc_cu + tr_cu + trp_cu + hh_arope + hh_matdep IS NOT NULL)
    UNPIVOT (v FOR variable IN (inc_cu, tr_cu, trp_cu, hh_arope, hh_matdep))
    WINDOW cell AS (PARTITION BY survey_year, variable)
)
SELECT survey_year, a.variable AS variable_a, b.variable AS variable_b, count(*) AS n_households,
       max(a.n_in_year) - count(*) AS n_dropped, max(a.mean) AS mean_a, max(b.mean) AS mean_b,
       sum(a.n / nullif(a.n - 1, 0) * a.w * a.w * (a.v - a.mean) * (b.v - b.mean)) / sum(a.w) ^ 2
           * (min(a.v) < max(a.v) AND min(b.v) < max(b.v))::INT AS covariance
FROM cells a JOIN cells b USING (survey_year, hh_id)
GROUP BY ALL
