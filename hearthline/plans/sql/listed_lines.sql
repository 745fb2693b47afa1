-- The lines with content of the files in the manifest, split at the commas outside quotes.
SELECT line_id, survey_year, rec_type, regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1) AS fields
FROM wave_lines JOIN wave_files USING (survey_year, filename)
WHERE trim(line_text, ' ') <> ''
