-- uses: ranked_households
WITH positions AS (
    SELECT survey_year, x, cum_w, limit_no, 1 + (total_w - 1) * limit_no * 0.1 AS h
    FROM (SELECT survey_year, x, cum_w, total_w, unnest(range(11))::INT AS limit_no FROM ranked_households)
), ends AS (
    SELECT survey_year, limit_no, (h - floor(h))::DOUBLE AS fraction,
           coalesce(min(x) FILTER (cum_w >= floor(h)), max(x)) AS low,
           coalesce(min(x) FILTER (cum_w >= floor(h) + 1), max(x)) AS high
    FROM positions
    GROUP BY ALL
)
SELECT survey_year, limit_no, low + fraction * (high - low) AS income_limit FROM ends
