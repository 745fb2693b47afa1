-- uses: sampled_households stream_latest_corrections
SELECT survey_year, hh_id, db090, hx040, hx240, vhrentaa, 'unchanged' AS status, NULL::BIGINT AS correction_id
FROM sampled_households ANTI JOIN stream_latest_corrections USING (survey_year, hh_id)
UNION ALL
SELECT survey_year, hh_id, c.db090, c.hx040, c.hx240, c.vhrentaa, if(db030 IS NULL, 'inserted', 'updated'),
       correction_id
FROM stream_latest_corrections c LEFT JOIN sampled_households USING (survey_year, hh_id)
WHERE NOT withdrawn
