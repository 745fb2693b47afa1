SELECT survey_year, hh_id, correction_id, issued_at, withdrawn, db090, hx040, hx240, vhrentaa,
       count(DISTINCT correction_id) OVER (PARTITION BY survey_year, hh_id) AS n_corrections
FROM hh_corrections
QUALIFY row_number() OVER (PARTITION BY survey_year, hh_id ORDER BY issued_at DESC, correction_id DESC) = 1
