-- uses: ranked_households
WITH percentiles AS (
    SELECT survey_year, pct, min(x) FILTER (100 * cum_w >= pct * total_w) AS income
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS pct FROM ranked_households)
    GROUP BY ALL
)
SELECT this.survey_year, this.pct, prev.survey_year AS prev_year, this.income, prev.income AS prev_income,
       CASE WHEN prev.income > 0 THEN this.income / prev.income - 1 END AS growth
FROM percentiles this ASOF JOIN percentiles prev ON this.pct = prev.pct AND this.survey_year > prev.survey_year
