-- Every listed line with its wanted variables by name: as texts in c, integers in i and doubles in d.
-- uses: line_values
SELECT line_id, rec_type, map_from_entries(list((lower(variable), c))) AS c,
       map_from_entries(list((lower(variable), i))) AS i, map_from_entries(list((lower(variable), d))) AS d
FROM line_values
GROUP BY ALL
