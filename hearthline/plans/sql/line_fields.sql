-- Every field of every listed line, read as text, as an integer and as a double.
-- uses: listed_lines
WITH fields AS (
    SELECT * EXCLUDE (fields), generate_subscripts(fields, 1) AS field_no, trim(unnest(fields), ' ') AS field
    FROM listed_lines
), texts AS (
    SELECT *, trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ') AS raw_value FROM fields
)
SELECT line_id, survey_year, rec_type, field_no,
       CASE WHEN raw_value NOT IN ('', 'NA') THEN raw_value END AS c,
       CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+') THEN try_cast(raw_value AS BIGINT) END AS i,
       CASE WHEN regexp_full_match(raw_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(raw_value AS DOUBLE) END AS d
FROM texts
