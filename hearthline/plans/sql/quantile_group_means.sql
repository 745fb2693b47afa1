-- uses: households_in_deciles
SELECT survey_year, group_kind, group_no, count(*) AS n_households, sum(w) AS people, wavg(x, w) AS inc_mean
FROM (
    SELECT *, unnest(['decile', 'quintile']) AS group_kind, unnest([decile, ceil(decile / 2)::INT]) AS group_no
    FROM households_in_deciles
)
WHERE group_no IS NOT NULL
GROUP BY ALL
