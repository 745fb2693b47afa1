-- uses: households_by_origin
WITH hardships AS (
    SELECT survey_year, origin, w, poor, if(hh_matdep IN (0, 1), hh_matdep, NULL) AS deprived,
           (hh_wage_full + hh_wage_part + hh_self_full + hh_self_part + hh_retired = 0)::INT AS jobless,
           (hh_educ_sec_hi = 0 AND hh_educ_sup = 0)::INT AS unschooled, (hh_bad_health > 0)::INT AS ill,
           poor + deprived + jobless + unschooled + ill AS borne, (borne >= 2)::INT AS counts
    FROM households_by_origin
)
SELECT survey_year, origin, count(*) AS n_households, wavg(counts, w) AS headcount,
       sum(w * counts * borne / 5) / nullif(sum(w * counts), 0) AS intensity, wavg(counts * borne / 5, w) AS adjusted,
       wavg(counts * poor / 5, w) AS from_low_income, wavg(counts * deprived / 5, w) AS from_deprivation,
       wavg(counts * jobless / 5, w) AS from_joblessness, wavg(counts * unschooled / 5, w) AS from_low_education,
       wavg(counts * ill / 5, w) AS from_bad_health
FROM hardships
WHERE borne IS NOT NULL
GROUP BY ALL
