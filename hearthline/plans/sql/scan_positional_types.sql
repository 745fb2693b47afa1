-- uses: line_fields
WITH lines AS (
    SELECT list(c ORDER BY field_no) AS c, list(i ORDER BY field_no) AS i, list(d ORDER BY field_no) AS d
    FROM line_fields
    WHERE survey_year = 2018 AND rec_type = 'd'
    GROUP BY line_id
)
SELECT i[1] AS db010, c[2] AS db020, i[3] AS db030, c[4] AS db040, i[5] AS db040_f, i[6] AS db060, i[7] AS db060_f,
       d[8] AS db090, i[9] AS db090_f, i[10] AS db100, i[11] AS db100_f
FROM lines
