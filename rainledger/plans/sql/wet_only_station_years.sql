SELECT station, year(day)::INTEGER AS yy, count(*)::INTEGER AS n_days,
       (max(day) - min(day) + 1)::INTEGER AS span_days,
       sum(prcp)::DOUBLE / n_days AS reported_prcp, sum(prcp)::DOUBLE / span_days AS filled_prcp
FROM ${daily_amounts}
GROUP BY station, yy
HAVING min(prcp) > 0 AND n_days BETWEEN 20 AND 0.8 * span_days
