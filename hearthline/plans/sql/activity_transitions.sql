-- uses: activity_calendar interviews
WITH moves AS (
    SELECT survey_year, pb040, activity AS from_activity,
           lead(activity) OVER (PARTITION BY survey_year, indiv_id ORDER BY month_no) AS to_activity
    FROM activity_calendar JOIN interviews USING (survey_year, indiv_id)
)
SELECT survey_year, from_activity, to_activity, count(*) AS n_moves, sum(pb040) AS weighted_moves,
       sum(pb040) / sum(sum(pb040)) OVER (PARTITION BY survey_year, from_activity) AS probability
FROM moves
WHERE pb040 > 0 AND from_activity IS NOT NULL AND to_activity IS NOT NULL
GROUP BY survey_year, from_activity, to_activity
