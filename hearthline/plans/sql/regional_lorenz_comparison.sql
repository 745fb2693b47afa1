-- uses: ranked_households
WITH ranked AS (
    SELECT survey_year, region, x, w, sum(w) OVER (place ORDER BY x, hh_id) - w AS below, sum(w) OVER place AS total
    FROM ranked_households
    WHERE region IS NOT NULL
    WINDOW place AS (PARTITION BY survey_year, region)
), curves AS (
    SELECT survey_year, region, p, sum(x * greatest(least(p * total - below, w), 0)) / sum(w * x) AS held
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS p FROM ranked)
    GROUP BY ALL
    HAVING sum(w * x) > 0
)
SELECT survey_year, a.region AS region_a, b.region AS region_b,
       count(*) FILTER (a.held - b.held > 1e-9)::INT AS n_a_above,
       count(*) FILTER (b.held - a.held > 1e-9)::INT AS n_b_above,
       if(n_a_above > 0, if(n_b_above > 0, 'cross', 'a'), if(n_b_above > 0, 'b', 'equal')) AS verdict,
       if(verdict = 'equal', 0, max(abs(a.held - b.held))) AS max_distance
FROM curves a JOIN curves b USING (survey_year, p)
WHERE a.region < b.region
GROUP BY survey_year, a.region, b.region
