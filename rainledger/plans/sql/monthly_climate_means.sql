SELECT station, year(day)::INTEGER AS yy, month(day)::INTEGER AS mm,
       avg(value) FILTER (element = 'TMIN') AS avg_tmin,
       avg(value) FILTER (element = 'TMAX') AS avg_tmax,
       avg(value) FILTER (element = 'PRCP') AS avg_prcp,
       count(value) FILTER (element = 'TMIN') AS n_tmin,
       count(value) FILTER (element = 'TMAX') AS n_tmax,
       count(value) FILTER (element = 'PRCP') AS n_prcp
FROM observations JOIN ${real_dates} USING (date)
WHERE element IN ('TMIN', 'TMAX', 'PRCP')
GROUP BY ALL
