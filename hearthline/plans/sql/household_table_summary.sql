-- uses: household_table
WITH numbers AS (
    FROM (
        SELECT survey_year, IF(hh_weight > 0, hh_weight, NULL) AS w,
               COLUMNS(* EXCLUDE (survey_year, hh_id, head_id, hh_region, hh_type))::DOUBLE
        FROM household_table
    )
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (survey_year, w))))
), centred AS (
    SELECT *, sum(w * v) OVER cell / sum(w + 0 * v) OVER cell AS mean
    FROM numbers
    WINDOW cell AS (PARTITION BY survey_year, variable)
)
SELECT survey_year, variable, count(v) AS n_filled, count(*) - count(v) AS n_null,
       count(DISTINCT round(v, 6)) AS n_distinct, min(v) AS min_value, max(v) AS max_value, max(mean) AS mean_value,
       sqrt(sum(w * (v - mean) ^ 2) / sum(w + 0 * v)) AS sd_value
FROM centred
GROUP BY ALL
UNION ALL
SELECT survey_year, variable, count(v), count(*) - count(v), count(DISTINCT v), NULL, NULL, NULL, NULL
FROM (SELECT survey_year, hh_region, hh_type FROM household_table)
UNPIVOT INCLUDE NULLS (v FOR variable IN (hh_region, hh_type))
GROUP BY survey_year, variable
