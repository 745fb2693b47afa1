WITH d AS (SELECT db010 AS y, db030 AS id, count(*) AS n FROM hh_register GROUP BY ALL),
h AS (SELECT hb010 AS y, hb030 AS id, hb080, count(*) AS n FROM hh_detail GROUP BY ALL),
r AS (SELECT rb010 AS y, rb030 AS id, floor(rb030 / 100) AS hh, rb080, count(*) AS n FROM person_register GROUP BY ALL),
p AS (SELECT pb010 AS y, pb030 AS id, floor(pb030 / 100) AS hh, count(*) AS n FROM adult_detail GROUP BY ALL)
SELECT 'hh_register' AS source_table, y AS survey_year, id AS record_id, 'repeated' AS finding, n AS n_copies
FROM d WHERE n > 1
UNION ALL SELECT 'hh_detail', y, id, 'repeated', n FROM h WHERE n > 1
UNION ALL SELECT 'person_register', y, id, 'repeated', n FROM r WHERE n > 1
UNION ALL SELECT 'adult_detail', y, id, 'repeated', n FROM p WHERE n > 1
UNION ALL SELECT 'hh_register', y, id, 'no_detail', n FROM d ANTI JOIN h USING (y, id)
UNION ALL SELECT 'hh_register', y, id, 'no_members', n FROM d ANTI JOIN r ON r.y = d.y AND r.hh = d.id
UNION ALL SELECT 'hh_detail', y, id, 'no_register', n FROM h ANTI JOIN d USING (y, id)
UNION ALL SELECT 'hh_detail', y, id, 'bad_head', n FROM h ANTI JOIN p ON p.y = h.y AND p.hh = h.id AND p.id = hb080
UNION ALL SELECT 'person_register', y, id, 'no_register', n FROM r ANTI JOIN d ON r.y = d.y AND r.hh = d.id
UNION ALL SELECT 'person_register', y, id, 'no_interview', n FROM r ANTI JOIN p USING (y, id) WHERE y - rb080 >= 17
UNION ALL SELECT 'adult_detail', y, id, 'no_person', n FROM p ANTI JOIN r USING (y, id)
