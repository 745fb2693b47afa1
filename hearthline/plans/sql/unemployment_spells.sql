-- uses: activity_calendar interviews
WITH runs AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY survey_year, indiv_id ORDER BY month_no) AS run
    FROM activity_calendar
    WHERE activity_code = 5
), spells AS (
    SELECT survey_year, indiv_id, min(month_no) AS start_month, count(*)::INT AS n_months
    FROM runs
    GROUP BY survey_year, indiv_id, run
)
SELECT spells.*,
       CASE WHEN start_month + n_months = 13 THEN 'ongoing'
            WHEN months[start_month + n_months] BETWEEN 1 AND 4 THEN 'work'
            WHEN months[start_month + n_months] BETWEEN 6 AND if(survey_year < 2009, 9, 11) THEN 'inactive'
            ELSE 'unknown' END AS outcome
FROM spells JOIN interviews USING (survey_year, indiv_id)
