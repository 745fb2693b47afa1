-- The distinct adult interviews, with the twelve monthly codes of their era.
SELECT DISTINCT *, pb010 AS survey_year, pb030 AS indiv_id, floor(pb030 / 100)::BIGINT AS hh_id,
       if(pb010 < 2009,
          [pl210a, pl210b, pl210c, pl210d, pl210e, pl210f, pl210g, pl210h, pl210i, pl210j, pl210k, pl210l],
          [pl211a, pl211b, pl211c, pl211d, pl211e, pl211f, pl211g, pl211h, pl211i, pl211j, pl211k, pl211l]) AS months
FROM adult_detail
