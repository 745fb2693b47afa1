WITH answers AS (
    SELECT hb010 AS survey_year, 'hy030n' AS variable, hy030n AS value, hy030n_f AS flag
    FROM (SELECT DISTINCT * FROM hh_detail)
    UNION ALL
    SELECT rb010, unnest(['rb050', 'rb220', 'rb230', 'rb240', 'rb280', 'rb290']),
           unnest([rb050, rb220, rb230, rb240, rb280, rb290]),
           unnest([rb050_f, rb220_f, rb230_f, rb240_f, rb280_f, rb290_f])
    FROM (SELECT DISTINCT * FROM person_register)
    UNION ALL
    SELECT pb010, unnest(['pb190', 'pb200', 'pb210', 'pb220a', 'pe040', 'pl200', 'ph010']),
           unnest([pb190, pb200, pb210, pb220a, pe040, pl200, ph010]),
           unnest([pb190_f, pb200_f, pb210_f, pb220a_f, pe040_f, pl200_f, ph010_f])
    FROM (SELECT DISTINCT * FROM adult_detail)
)
SELECT survey_year, variable, count(*) FILTER (flag = 1) AS n_present, count(*) FILTER (flag = -1) AS n_missing,
       count(*) FILTER (flag = -2) AS n_not_applicable,
       count(*) - n_present - n_missing - n_not_applicable AS n_unflagged,
       n_missing / nullif(n_present + n_missing, 0) AS nonresponse,
       count(*) FILTER (if(value IS NULL, flag = 1, flag IN (-1, -2))) AS n_contradictions
FROM answers
GROUP BY survey_year, variable
