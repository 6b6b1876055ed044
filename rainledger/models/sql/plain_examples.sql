WITH unscaled AS (SELECT * REPLACE (round(avg_prcp) AS avg_prcp) FROM ${examples}, ${plain_bounds})
SELECT *, draw / 4294967296 < 0.6 AS is_train FROM ${scaled_rows}
