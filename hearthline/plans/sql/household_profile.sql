-- uses: sampled_households
SELECT survey_year, hh_id, db090 AS hh_weight, region AS hh_region,
       (db100 = 1)::INT AS hh_urb_hi, (db100 = 3)::INT AS hh_urb_lo, hx040 AS hh_size, hx240 AS hh_cunits,
       CASE WHEN hx060 BETWEEN 1 AND 14 THEN printf('HH_%02d', hx060) END AS hh_type, vhrentaa AS hh_inc,
       CASE WHEN hy022_f = '0' THEN 0 WHEN hy022_f IS NOT NULL THEN hy020 - hy022 END AS hh_tr,
       CASE WHEN hy022_f = '0' THEN 0 WHEN hy022_f IS NOT NULL THEN hy020 - hy023 END AS hh_trp,
       vhpobreza AS hh_arope, vhmatdep AS hh_matdep
FROM sampled_households
