SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       w_year, w_latitude, w_longitude, intercept,
       avg(miss * miss) FILTER (is_train) AS train_mse,
       avg(miss * miss) FILTER (NOT is_train) AS test_mse
FROM (SELECT *, w_year * x1 + w_latitude * x2 + w_longitude * x3 + intercept - y AS miss
      FROM ${ridge_examples}, ${ridge_weights})
GROUP BY ALL
