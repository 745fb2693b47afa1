-- uses: anchored_households
WITH real AS (
    SELECT survey_year, w, x / price_factor AS z, base_line FROM anchored_households WHERE base_line * z IS NOT NULL
), years AS (
    SELECT survey_year, wavg(z, w) AS real_mean, lag(survey_year) OVER (ORDER BY survey_year) AS prev_year
    FROM real
    GROUP BY survey_year
    HAVING real_mean > 0
), rates AS (
    SELECT a.survey_year AS a, b.survey_year AS b, wavg((z * (a.real_mean / b.real_mean) < base_line)::INT, w) AS p
    FROM years a, years b JOIN real r ON r.survey_year = b.survey_year
    GROUP BY ALL
)
SELECT t.survey_year, t.prev_year, t.real_mean, t.real_mean / s.real_mean - 1 AS real_growth, tt.p - ss.p AS pov_change,
       (ts.p - ss.p + tt.p - st.p) / 2 AS growth_part, (st.p - ss.p + tt.p - ts.p) / 2 AS redistribution_part
FROM years t
JOIN years s ON s.survey_year = t.prev_year
JOIN rates tt ON (tt.a, tt.b) = (t.survey_year, t.survey_year)
JOIN rates ts ON (ts.a, ts.b) = (t.survey_year, s.survey_year)
JOIN rates st ON (st.a, st.b) = (s.survey_year, t.survey_year)
JOIN rates ss ON (ss.a, ss.b) = (s.survey_year, s.survey_year)
