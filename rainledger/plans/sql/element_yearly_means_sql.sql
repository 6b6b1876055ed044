SELECT station, element, floor(date / 10000)::INTEGER AS yy,
       count(*) AS n_rows, count(value) AS n_values, avg(value) AS avg_value
FROM observations
GROUP BY ALL
