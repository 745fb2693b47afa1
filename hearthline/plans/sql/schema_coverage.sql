-- uses: header_catalog dictionary_variables
WITH places AS (
    SELECT survey_year, rec_type, variable, count(field_no) > 0 AS available, min(field_no) AS field_no
    FROM wave_files
    JOIN dictionary_variables USING (rec_type)
    LEFT JOIN header_catalog USING (survey_year, rec_type, variable)
    GROUP BY ALL
)
SELECT *, CASE WHEN available <> lag(available) OVER (PARTITION BY rec_type, variable ORDER BY survey_year)
               THEN if(available, 'added', 'dropped') END AS drift
FROM places
