-- A household belongs to the poorest fraction p with the part of its weight that lies below that fraction.
-- uses: ranked_households
WITH placed AS (
    SELECT survey_year, x, w, sum(w) OVER (wave ORDER BY x, hh_id) - w AS before, sum(w) OVER wave AS everyone
    FROM ranked_households
    WINDOW wave AS (PARTITION BY survey_year)
), held AS (
    SELECT survey_year, pct, sum(x * least(greatest(pct / 100 * everyone - before, 0), w)) / sum(x * w) AS poorest
    FROM (SELECT *, unnest([20, 40, 50, 80, 90, 99]) AS pct FROM placed)
    GROUP BY ALL
    HAVING sum(x * w) > 0
), shares AS (
    SELECT survey_year, max(poorest) FILTER (pct = 20) AS bottom_20, max(poorest) FILTER (pct = 40) AS bottom_40,
           max(poorest) FILTER (pct = 50) AS bottom_50, 1 - max(poorest) FILTER (pct = 80) AS top_20,
           1 - max(poorest) FILTER (pct = 90) AS top_10, 1 - max(poorest) FILTER (pct = 99) AS top_1
    FROM held
    GROUP BY ALL
)
SELECT *, if(bottom_20 > 1e-9, top_20 / bottom_20, NULL) AS s80_s20,
       if(bottom_40 > 1e-9, top_10 / bottom_40, NULL) AS palma
FROM shares
