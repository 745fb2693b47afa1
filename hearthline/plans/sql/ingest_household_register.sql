-- uses: line_records
SELECT i.db010, i.db030, c.db040, d.db090, i.db100 FROM line_records WHERE rec_type = 'd'
