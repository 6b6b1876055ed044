SELECT station, year(day)::INTEGER AS yy, month(day)::INTEGER AS mm,
       (year(day) * 12 + month(day) - 1)::INTEGER AS month, sum(prcp)::BIGINT AS total,
       list(prcp ORDER BY day) AS amounts
FROM ${daily_amounts}
GROUP BY ALL
HAVING count(*) = day(last_day(min(day)))
