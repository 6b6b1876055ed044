SELECT station, day, max(value) AS prcp
FROM observations JOIN ${real_dates} USING (date)
WHERE element = 'PRCP' AND qflag IS NULL AND value >= 0
GROUP BY station, day
