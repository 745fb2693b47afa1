WITH entries AS (
    SELECT rec_type, line_no, trim(split_part(line_text, '#', 1), ' ') AS entry
    FROM dictionary_lines
    WHERE entry <> ''
    QUALIFY row_number() OVER (PARTITION BY rec_type ORDER BY line_no) > 1
), firsts AS (
    SELECT rec_type, line_no, trim(split_part(entry, ',', 1), ' ') AS variable,
           nullif(trim(split_part(entry, ',', 2), ' '), '') AS type_letter
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY rec_type, variable ORDER BY line_no) = 1
)
SELECT rec_type, variable, row_number() OVER (PARTITION BY rec_type ORDER BY line_no)::INT AS var_no, type_letter,
       CASE type_letter WHEN 'i' THEN 'bigint' WHEN 'd' THEN 'double' ELSE 'string' END AS data_type
FROM firsts
