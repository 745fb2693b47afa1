-- The ranked households with their wave's prices relative to those of 2008, and that wave's line.
-- uses: ranked_households
SELECT h.*, p.cpi / (SELECT max(cpi) FROM price_index WHERE price_year = 2007 AND cpi > 0) AS price_factor,
       (SELECT max(line) FROM ranked_households WHERE survey_year = 2008) AS base_line
FROM ranked_households h LEFT JOIN price_index p ON price_year = survey_year - 1 AND cpi > 0
