-- The native-born are reweighted to the traits of the foreign-born, among the combinations that both have.
-- uses: households_by_origin
WITH matched AS (
    SELECT survey_year, w, poor, origin <> 'home' AS abroad,
           sum(w) FILTER (origin <> 'home') OVER alike / sum(w) FILTER (origin = 'home') OVER alike AS ratio
    FROM households_by_origin
    WHERE origin <> 'unknown'
    WINDOW alike AS (
        PARTITION BY survey_year, if(hh_size > 4, 4, hh_size), head_age >= 45, head_age >= 65, head_educ_sec_hi,
                     head_educ_sup, hh_unem > 0
    )
), rates AS (
    SELECT survey_year, sum(w * poor) FILTER (abroad) / sum(w) FILTER (abroad) AS pov_abroad,
           sum(w * poor) FILTER (NOT abroad) / sum(w) FILTER (NOT abroad) AS pov_home,
           sum(if(ratio > 0, w, 0)) FILTER (abroad) / sum(w) FILTER (abroad) AS matched_share,
           sum(w * poor) FILTER (abroad AND ratio > 0) / sum(w) FILTER (abroad AND ratio > 0) AS abroad_matched,
           sum(w * poor) FILTER (NOT abroad AND ratio > 0) / sum(w) FILTER (NOT abroad AND ratio > 0) AS home_matched,
           sum(w * ratio * poor) FILTER (NOT abroad) / sum(w * ratio) FILTER (NOT abroad) AS home_reweighted
    FROM matched
    GROUP BY ALL
)
SELECT survey_year, pov_abroad, pov_home, matched_share, pov_abroad - pov_home AS gap,
       home_reweighted - home_matched AS explained, abroad_matched - home_reweighted AS unexplained,
       (pov_abroad - abroad_matched) - (pov_home - home_matched) AS unmatched
FROM rates
