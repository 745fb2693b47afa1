-- uses: line_values
SELECT survey_year, rec_type, count(DISTINCT line_id) AS n_rows,
       count(DISTINCT line_id) FILTER (regexp_full_match(variable, '[DHRP]B0[13]0') AND i IS NULL) AS n_keyless,
       count(CASE data_type WHEN 'bigint' THEN i::TEXT WHEN 'double' THEN d::TEXT ELSE c END) AS n_filled,
       sum(d) FILTER (lower(variable) IN ('db090', 'vhrentaa', 'rb050', 'pb040')) AS total
FROM line_values
GROUP BY ALL
