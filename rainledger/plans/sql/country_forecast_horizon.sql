WITH unscaled AS (
    SELECT * FROM ${scoring_entries}, ${current_model}, range(2016, 2051) AS years(yy)
)
SELECT country, yy::INTEGER AS yy, avg(prediction) AS avg_prcp,
       min(prediction) AS lowest_prcp, max(prediction) AS highest_prcp
FROM ${scored_rows} JOIN ${country_entries} USING (code)
GROUP BY ALL
