-- The distinct register rows with their interview and region, income per unit x and weight in people w.
SELECT d.*, h.*, db010 AS survey_year, db030 AS hh_id, region_label AS region, sort_order,
       vhrentaa / nullif(hx240, 0) AS x, db090 * hx040 AS w, count(*) OVER () AS n
FROM (SELECT DISTINCT * FROM hh_register) d
LEFT JOIN (SELECT DISTINCT * FROM hh_detail) h ON hb010 = db010 AND hb030 = db030
LEFT JOIN region_codes ON region_code = db040
