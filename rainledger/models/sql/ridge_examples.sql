WITH unscaled AS (SELECT * FROM ${examples}, ${ridge_bounds})
SELECT *, draw / 4294967296 < 0.8 AS is_train FROM ${scaled_rows}
