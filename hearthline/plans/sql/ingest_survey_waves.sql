-- uses: schema_coverage line_values
SELECT survey_year, rec_type, variable, available AS in_file, count(line_id) AS n_rows,
       count(CASE data_type WHEN 'bigint' THEN i::TEXT WHEN 'double' THEN d::TEXT ELSE c END) AS n_filled,
       sum(CASE data_type WHEN 'bigint' THEN i::DOUBLE WHEN 'double' THEN d END) AS total
FROM schema_coverage LEFT JOIN line_values USING (survey_year, rec_type, variable)
GROUP BY ALL
