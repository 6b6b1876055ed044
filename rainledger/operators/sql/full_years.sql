SELECT station, left(station, 2) AS code, year(day)::INTEGER AS yy,
       sum(prcp)::DOUBLE / count(*) AS avg_prcp, max(prcp) AS max_prcp
FROM ${daily_amounts}
GROUP BY ALL
HAVING count(*) >= 330
