-- uses: header_catalog listed_lines line_values
WITH widths AS (SELECT survey_year, rec_type, count(*) AS width FROM header_catalog GROUP BY ALL)
SELECT line_id, survey_year, rec_type, if(len(fields) < width, 'short', 'long') AS problem,
       NULL::TEXT AS variable, NULL::TEXT AS raw_value
FROM listed_lines JOIN widths USING (survey_year, rec_type)
WHERE len(fields) <> width
UNION ALL
SELECT line_id, survey_year, rec_type, 'unparsable', variable, c
FROM line_values
WHERE c IS NOT NULL AND (data_type = 'bigint' AND i IS NULL OR data_type = 'double' AND d IS NULL)
