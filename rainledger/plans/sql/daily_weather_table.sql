SELECT station, day AS obs_date,
       max(value) FILTER (element = 'PRCP') / 10 AS prcp_mm,
       max(value) FILTER (element = 'SNOW') AS snow_mm,
       max(value) FILTER (element = 'TMAX') / 10 AS tmax_c,
       min(value) FILTER (element = 'TMIN') / 10 AS tmin_c
FROM observations JOIN ${real_dates} USING (date)
WHERE qflag IS NULL AND value <> -9999
  AND (element IN ('TMAX', 'TMIN') OR element IN ('PRCP', 'SNOW') AND value >= 0)
GROUP BY station, day
