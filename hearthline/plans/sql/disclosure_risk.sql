-- uses: household_table
WITH visible AS (
    SELECT survey_year, hh_id, hh_region AS region, hh_urb_hi AS dense_area, hh_size, head_female,
           floor(head_age / 10)::INT AS head_decade,
           CASE 1 WHEN head_country_home THEN 'home' WHEN head_country_eu THEN 'eu'
                  WHEN head_country_other THEN 'other' ELSE 'unknown' END AS origin,
           hh_weight
    FROM household_table
), counted AS (
    SELECT * EXCLUDE (hh_weight), count(*) OVER alike AS n_sampled,
           sum(greatest(hh_weight, 1)) OVER alike AS est_households, n_sampled / est_households AS p
    FROM visible
    WINDOW alike AS (PARTITION BY survey_year, region, dense_area, hh_size, head_female, head_decade, origin)
)
SELECT * EXCLUDE (p),
       CASE WHEN p = 1 THEN 1 / n_sampled WHEN n_sampled = 1 THEN -p / (1 - p) * ln(p)
            ELSE p / (1 - p) + (p / (1 - p)) ^ 2 * ln(p) END AS risk
FROM counted
WHERE n_sampled <= 2
