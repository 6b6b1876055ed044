WITH RECURSIVE training AS MATERIALIZED (
    SELECT x1, x2, x3, y FROM ${plain_examples} WHERE is_train
), descent(t, w1, w2, w3, moved) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT t + 1, w1 - d1, w2 - d2, w3 - d3, sqrt(d1 * d1 + d2 * d2 + d3 * d3)
    FROM (SELECT t, w1, w2, w3, avg(push * x1) AS d1, avg(push * x2) AS d2, avg(push * x3) AS d3
          FROM (SELECT *, 0.1 / sqrt(t + 1) * (w1 * x1 + w2 * x2 + w3 * x3 - y) AS push
                FROM descent, training
                WHERE t < 2 OR t < 5000
                      AND moved >= 0.001 * greatest(1, sqrt(w1 * w1 + w2 * w2 + w3 * w3)))
          GROUP BY t, w1, w2, w3)
)
SELECT t AS iterations, w1 AS w_year, w2 AS w_latitude, w3 AS w_longitude,
       avg(pow(w1 * x1 + w2 * x2 + w3 * x3 - y, 2)) AS train_mse
FROM (SELECT * FROM descent ORDER BY t DESC LIMIT 1), training
GROUP BY ALL
