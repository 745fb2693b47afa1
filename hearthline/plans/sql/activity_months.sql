-- uses: activity_calendar
SELECT survey_year, indiv_id,
       count(*) FILTER (activity = 'wage_full')::INT AS wage_full,
       count(*) FILTER (activity = 'wage_part')::INT AS wage_part,
       count(*) FILTER (activity = 'self_full')::INT AS self_full,
       count(*) FILTER (activity = 'self_part')::INT AS self_part,
       count(*) FILTER (activity = 'unem')::INT AS unem,
       count(*) FILTER (activity = 'retired')::INT AS retired,
       count(*) FILTER (activity = 'other_inactive')::INT AS other_inactive
FROM activity_calendar
GROUP BY ALL
