WITH corrections AS (
    SELECT DISTINCT correction_id, survey_year, withdrawn, make_timestamp(epoch_us(issued_at))::DATE AS issue_day,
           (epoch_us(received_at) - epoch_us(issued_at)) / 1e6 AS delay
    FROM hh_corrections
)
SELECT issue_day, survey_year, count(*) AS n_corrections, count(*) FILTER (withdrawn) AS n_withdrawals,
       count(*) FILTER (delay > 24 * 3600) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM corrections
GROUP BY ALL
