WITH unscaled AS (SELECT *, 2020 AS yy FROM ${scoring_entries}, ${ridge_bounds}, ${ridge_weights})
SELECT country, count(*) AS n_forecasts, avg(prediction) AS avg_prcp
FROM ${scored_rows} JOIN ${country_entries} USING (code)
GROUP BY country
