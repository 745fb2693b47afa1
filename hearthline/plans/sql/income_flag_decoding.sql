WITH flags AS (
    SELECT hb010 AS survey_year, unnest(['hy020', 'hy022', 'hy023']) AS variable,
           unnest([hy020_f, hy022_f, hy023_f]) AS flag
    FROM (SELECT DISTINCT * FROM hh_detail)
), packed AS (
    SELECT *, CASE WHEN regexp_full_match(flag, '[1-4][0-9][0-9]{3}\.[0-9]{5}') THEN flag END AS digits FROM flags
)
SELECT survey_year, variable,
       CASE WHEN digits IS NOT NULL THEN ['net', 'gross', 'both', 'unknown'][digits[1]::INT]
            WHEN flag IS NULL OR flag = '-1' THEN 'missing' WHEN flag LIKE '0%' THEN 'no_income'
            ELSE 'invalid' END AS basis,
       digits[2]::INT AS imputation_method, count(*) AS n_households, avg(digits[3:]::DOUBLE) AS mean_factor
FROM packed
GROUP BY ALL
