-- uses: registered_people
WITH known AS (
    SELECT survey_year, hh_id, CASE WHEN rb090 IN (1, 2) THEN rb090 = 2 END AS f,
           CASE WHEN age BETWEEN 0 AND 89 THEN age END AS years
    FROM registered_people
), cells AS (
    SELECT survey_year, hh_id,
           f AND years < 16 AS f_age_15, f AND years BETWEEN 16 AND 29 AS f_age_16_29,
           f AND years BETWEEN 30 AND 44 AS f_age_30_44, f AND years BETWEEN 45 AND 64 AS f_age_45_64,
           f AND years > 64 AS f_age_65,
           NOT f AND years < 16 AS m_age_15, NOT f AND years BETWEEN 16 AND 29 AS m_age_16_29,
           NOT f AND years BETWEEN 30 AND 44 AS m_age_30_44, NOT f AND years BETWEEN 45 AND 64 AS m_age_45_64,
           NOT f AND years > 64 AS m_age_65
    FROM known
), counts AS (
    SELECT survey_year, hh_id, CASE WHEN count(COLUMNS('^._age_.*')) = count(*)
                                    THEN sum(COLUMNS('^._age_.*')::INT) END::BIGINT AS "\0"
    FROM cells
    GROUP BY ALL
)
SELECT *, list_reduce([*COLUMNS('^m_')], lambda a, b: a + b) AS men,
       list_reduce([*COLUMNS('^f_')], lambda a, b: a + b) AS women,
       f_age_15 + m_age_15 AS age_15, f_age_16_29 + m_age_16_29 AS age_16_29, f_age_30_44 + m_age_30_44 AS age_30_44,
       f_age_45_64 + m_age_45_64 AS age_45_64, f_age_65 + m_age_65 AS age_65
FROM counts
