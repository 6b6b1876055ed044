WITH unscaled AS (
    SELECT * FROM ${examples}, ${ridge_bounds}, ${ridge_weights} WHERE draw / 4294967296 >= 0.8
)
SELECT station, yy, latitude, longitude, avg_prcp, prediction FROM ${scored_rows}
