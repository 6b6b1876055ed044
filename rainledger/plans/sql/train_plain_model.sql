SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       w_year, w_latitude, w_longitude, min_prcp, max_prcp,
       avg(pow(w_year * x1 + w_latitude * x2 + w_longitude * x3 - y, 2)) FILTER (NOT is_train)
           AS test_mse
FROM ${plain_examples}, ${plain_weights}
GROUP BY ALL
