-- uses: line_records
SELECT i.rb010, i.rb030, d.rb050, i.rb050_f, i.rb080, i.rb090, i.rb200, i.rb220, i.rb220_f, i.rb230, i.rb230_f,
       i.rb240, i.rb240_f, i.rb280, i.rb280_f, i.rb290, i.rb290_f, i.vrlowjob, i.vreu2020
FROM line_records
WHERE rec_type = 'r'
