-- uses: households_by_origin
WITH origins AS (
    SELECT survey_year, origin, sum(w) / sum(sum(w)) OVER (PARTITION BY survey_year) AS share, wavg(poor, w) AS pov
    FROM households_by_origin
    GROUP BY survey_year, origin
), steps AS (
    SELECT survey_year, lag(survey_year) OVER (ORDER BY survey_year) AS prev_year
    FROM (SELECT DISTINCT survey_year FROM origins)
    QUALIFY prev_year IS NOT NULL
), earlier AS (
    SELECT steps.*, origin, share AS prev_share, pov AS prev_pov
    FROM origins JOIN steps ON origins.survey_year = prev_year
), compared AS (
    SELECT survey_year, origin, prev_year, coalesce(share, 0) AS share, pov, coalesce(prev_share, 0) AS prev_share,
           prev_pov, list_avg([pov, prev_pov]) AS mean_pov
    FROM (SELECT * FROM origins JOIN steps USING (survey_year)) FULL JOIN earlier USING (survey_year, prev_year, origin)
)
SELECT * EXCLUDE (mean_pov), coalesce((share + prev_share) / 2 * (pov - prev_pov), 0) AS within_effect,
       (share - prev_share) * (mean_pov - sum((share + prev_share) / 2 * mean_pov) OVER (PARTITION BY survey_year))
           AS shift_effect
FROM compared
