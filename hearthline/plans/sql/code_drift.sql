WITH answers AS (
    FROM (SELECT DISTINCT db010 AS survey_year, db030 AS id, db040, db100::VARCHAR AS db100 FROM hh_register)
    UNPIVOT INCLUDE NULLS (code FOR variable IN (db040, db100))
    UNION ALL
    FROM (
        SELECT DISTINCT hb010 AS survey_year, hb030 AS id, left(COLUMNS('hy02._f'), 2),
               COLUMNS('hy030n_f|hs01._f|hh02.|hx060|vhpobreza|vhmatdep')::VARCHAR
        FROM hh_detail
    )
    UNPIVOT INCLUDE NULLS (code FOR variable IN (COLUMNS(* EXCLUDE (survey_year, id))))
    UNION ALL
    FROM (
        SELECT DISTINCT rb010 AS survey_year, rb030 AS id, COLUMNS('_f$|^vr|rb090|rb200|rb280|rb290')::VARCHAR
        FROM person_register
    )
    UNPIVOT INCLUDE NULLS (code FOR variable IN (COLUMNS(* EXCLUDE (survey_year, id))))
    UNION ALL
    FROM (
        SELECT DISTINCT pb010 AS survey_year, pb030 AS id, COLUMNS(* EXCLUDE (pb010, pb030, pb040, pl200))::VARCHAR
        FROM adult_detail
    )
    UNPIVOT INCLUDE NULLS (code FOR variable IN (COLUMNS(* EXCLUDE (survey_year, id))))
), waves AS (
    SELECT survey_year, variable, lag(survey_year) OVER series AS prev_year, count(*) AS n_records,
           lag(count(*)) OVER series AS prev_records
    FROM answers
    GROUP BY survey_year, variable
    WINDOW series AS (PARTITION BY variable ORDER BY survey_year)
), shares AS (
    SELECT w.survey_year, variable, prev_year, n_records, code,
           count_if(a.survey_year = w.survey_year) / n_records AS now,
           count_if(a.survey_year = prev_year) / prev_records AS before
    FROM waves w JOIN answers a USING (variable)
    WHERE prev_year IS NOT NULL AND a.survey_year IN (w.survey_year, prev_year)
    GROUP BY w.survey_year, variable, prev_year, n_records, prev_records, code
)
SELECT survey_year, variable, prev_year, n_records, sum(abs(now - before)) / 2 AS distance,
       count_if(before = 0)::BIGINT AS n_new, count_if(now = 0)::BIGINT AS n_gone
FROM shares
GROUP BY ALL
