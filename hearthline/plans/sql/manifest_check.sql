WITH counted AS (SELECT survey_year, filename, count(*) AS n FROM wave_lines GROUP BY ALL)
SELECT survey_year, survey_year || '/' || filename AS path, rec_type, coalesce(n, 0) AS n_lines,
       CASE WHEN rec_type IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM wave_files FULL JOIN counted USING (survey_year, filename)
