WITH split AS (
    SELECT survey_year, rec_type, regexp_extract_all(header_line || ',', '((?:"[^"]*"|[^,"])*),', 1) AS fields
    FROM wave_files
), fields AS (
    SELECT survey_year, rec_type, generate_subscripts(fields, 1)::INT AS field_no, trim(unnest(fields), ' ') AS field
    FROM split
)
SELECT survey_year, rec_type, field_no,
       nullif(trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' '), '') AS variable
FROM fields
