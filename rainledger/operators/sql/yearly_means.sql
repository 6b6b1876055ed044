SELECT station, left(station, 2) AS code, floor(date / 10000)::INTEGER AS yy,
       count(value) AS n_values, sum(value)::DOUBLE / count(value) AS avg_prcp
FROM observations
WHERE element = 'PRCP'
GROUP BY ALL
