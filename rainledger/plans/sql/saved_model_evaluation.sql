WITH unscaled AS (SELECT * FROM ${examples}, saved_models)
SELECT model_id, yy, count(*) AS n_examples, avg(pow(score - y, 2)) AS mse,
       sqrt(avg(pow(prediction - avg_prcp, 2))) AS rmse
FROM ${scored_rows}
GROUP BY model_id, yy
