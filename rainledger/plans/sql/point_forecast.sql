WITH unscaled AS (SELECT *, 2016 AS yy FROM ${scoring_entries}, ${current_model})
SELECT line_id, station, latitude, longitude, prediction,
       w_year * yy + w_latitude * latitude + w_longitude * longitude + intercept AS raw_score
FROM ${scored_rows}
