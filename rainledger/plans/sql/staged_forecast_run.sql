WITH unscaled AS (SELECT *, 2016 AS yy FROM ${scoring_entries}, ${plain_bounds}, ${plain_weights})
SELECT line_id, station, latitude, longitude, prediction FROM ${scored_rows}
