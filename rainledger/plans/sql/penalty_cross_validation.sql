WITH scaled AS ${ridge_examples},
     fit_rows AS (SELECT *, 1 AS constant
                  FROM scaled, range(5) AS folds(fit),
                       unnest([0.001, 0.01, 0.1, 1, 10]::DOUBLE[]) AS penalties(penalty)
                  WHERE draw % 5 <> fit)
SELECT penalty, count(*) AS n_examples,
       avg(pow(w_year * x1 + w_latitude * x2 + w_longitude * x3 + intercept - y, 2)) AS cv_mse,
       row_number() OVER (ORDER BY cv_mse, penalty DESC) = 1 AS is_best
FROM scaled JOIN ${linear_fits} ON draw % 5 = fit
GROUP BY penalty
