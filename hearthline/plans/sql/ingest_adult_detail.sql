-- uses: line_records
SELECT i.pb010, i.pb030, d.pb040, i.pb190, i.pb190_f, i.pb200, i.pb200_f, i.pb210, i.pb210_f, i.pb220a, i.pb220a_f,
       i.pe040, i.pe040_f, i.pe041, i.pl015, i.pl016, i.pl050, i.pl051, i.pl051a, i.pl051b, i.pl200, i.pl200_f,
       i.pl210a, i.pl210b, i.pl210c, i.pl210d, i.pl210e, i.pl210f,
       i.pl210g, i.pl210h, i.pl210i, i.pl210j, i.pl210k, i.pl210l,
       i.pl211a, i.pl211b, i.pl211c, i.pl211d, i.pl211e, i.pl211f,
       i.pl211g, i.pl211h, i.pl211i, i.pl211j, i.pl211k, i.pl211l,
       i.ph010, i.ph010_f
FROM line_records
WHERE rec_type = 'p'
