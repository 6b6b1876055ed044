WITH fit_rows AS (SELECT *, code AS fit, 10 AS penalty, 1 AS constant FROM ${ridge_examples})
SELECT code, count(*) AS n_examples, w_year, w_latitude, w_longitude, intercept,
       avg(pow(w_year * x1 + w_latitude * x2 + w_longitude * x3 + intercept - y, 2)) AS train_mse
FROM fit_rows JOIN ${linear_fits} USING (fit)
GROUP BY ALL
