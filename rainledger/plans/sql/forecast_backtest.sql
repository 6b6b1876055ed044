WITH known AS ${examples},
     bounds AS (SELECT fit, 3 AS span, 1990 AS min_year, 2050 AS max_year,
                       min(avg_prcp) AS min_prcp, max(avg_prcp) AS max_prcp,
                       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
                       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
                       avg(avg_prcp) AS overall
                FROM (SELECT DISTINCT yy AS fit FROM known) JOIN known ON yy < fit
                GROUP BY fit),
     unscaled AS (SELECT * FROM known JOIN bounds ON yy <= fit),
     scaled AS ${scaled_rows},
     fit_rows AS (SELECT *, 10 AS penalty, 1 AS constant FROM scaled WHERE yy < fit),
     averages AS (SELECT fit, station, avg(avg_prcp) AS usual FROM fit_rows GROUP BY ALL)
SELECT yy, n_fitted AS n_train, count(*) AS n_test,
       sqrt(avg(pow(min_prcp + (w_year * x1 + w_latitude * x2 + w_longitude * x3 + intercept) / 3
                               * (max_prcp - min_prcp) - avg_prcp, 2))) AS model_rmse,
       sqrt(avg(pow(coalesce(usual, overall) - avg_prcp, 2))) AS baseline_rmse
FROM scaled JOIN ${linear_fits} USING (fit) LEFT JOIN averages USING (fit, station)
WHERE yy = fit
GROUP BY ALL
