-- Scores the rows of a table named unscaled by the model that each of them carries.
SELECT *, w_year * x1 + w_latitude * x2 + w_longitude * x3 + intercept AS score,
       min_prcp + score / nullif(span, 0) * (max_prcp - min_prcp) AS prediction
FROM ${scaled_rows}
