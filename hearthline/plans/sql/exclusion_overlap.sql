-- uses: registered_people
WITH signs AS (
    SELECT survey_year, rb050, vreu2020, vhpobreza AS poor, vhmatdep AS deprived,
           CASE vrlowjob WHEN 9 THEN 0 ELSE vrlowjob END AS low_work
    FROM registered_people JOIN (SELECT DISTINCT * FROM hh_detail) ON hb010 = survey_year AND hb030 = hh_id
)
SELECT survey_year, poor, deprived, low_work, count(*) AS n_people, sum(rb050) AS people,
       sum(rb050) / sum(sum(rb050)) OVER (PARTITION BY survey_year) AS people_share,
       count(*) FILTER (vreu2020 <> greatest(poor, deprived, low_work)) AS n_flag_differs
FROM signs
WHERE rb050 > 0 AND poor IN (0, 1) AND deprived IN (0, 1) AND low_work IN (0, 1)
GROUP BY survey_year, poor, deprived, low_work
