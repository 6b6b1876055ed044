SELECT left(station, 2) AS code, count(*) AS n_test, avg(avg_prcp) AS mean_observed,
       avg(prediction) AS mean_predicted, sqrt(avg(pow(prediction - avg_prcp, 2))) AS rmse
FROM ${holdout_predictions}
GROUP BY ALL
