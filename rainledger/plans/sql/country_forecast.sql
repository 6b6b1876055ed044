WITH catalogue_bounds AS (
    SELECT 3 AS span, 1990 AS min_year, 2050 AS max_year, 0 AS min_prcp, 8000 AS max_prcp,
           min(latitude) AS min_latitude, max(latitude) AS max_latitude,
           min(longitude) AS min_longitude, max(longitude) AS max_longitude
    FROM ${station_entries}
), unscaled AS (
    SELECT *, 2020 AS yy FROM ${scoring_entries}, catalogue_bounds, ${ridge_weights}
)
SELECT first_token AS country, avg(prediction) AS avg_prcp
FROM ${scored_rows} JOIN ${country_entries} USING (code)
GROUP BY first_token
