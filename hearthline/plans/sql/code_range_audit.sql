WITH checked AS (
    SELECT db010 AS survey_year, 'db100' AS variable, db100 AS bad_value, 1 AS low, 3 AS high
    FROM (SELECT DISTINCT * FROM hh_register)
    UNION ALL
    SELECT hb010, unnest(['hh020', 'hh021', 'hx040', 'hx060', 'vhpobreza', 'vhmatdep']),
           unnest([hh020, hh021, hx040, hx060, vhpobreza, vhmatdep]),
           unnest([1, 1, 1, 1, 0, 0]), unnest([4, 5, 99, 14, 1, 1])
    FROM (SELECT DISTINCT * FROM hh_detail)
    UNION ALL
    SELECT rb010, unnest(['rb080', 'rb090', 'rb200', 'vreu2020']), unnest([rb080, rb090, rb200, vreu2020]),
           unnest([rb010 - 86, 1, 1, 0]), unnest([rb010, 2, 2, 1])
    FROM (SELECT DISTINCT * FROM person_register)
    UNION ALL
    SELECT pb010, unnest(['pb190', 'ph010', 'pb200']), unnest([pb190, ph010, pb200]), 1, unnest([5, 5, 3])
    FROM (SELECT DISTINCT * FROM adult_detail)
)
SELECT survey_year, variable, bad_value, count(*) AS n_records
FROM checked
WHERE bad_value NOT BETWEEN low AND high
GROUP BY ALL
