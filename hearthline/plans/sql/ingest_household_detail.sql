-- uses: line_records
SELECT i.hb010, i.hb030, c.hb080, d.hy020, c.hy020_f, d.hy022, c.hy022_f, d.hy023, c.hy023_f, d.hy030n, i.hy030n_f,
       i.hs010_f, i.hs011_f, i.hh020, i.hh021, i.hx040, i.hx060, d.hx240, d.vhrentaa, d.vhrentaaia, i.vhpobreza,
       i.vhmatdep
FROM line_records
WHERE rec_type = 'h'
