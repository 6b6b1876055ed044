WITH records AS (
    SELECT station, max(prcp) AS record_prcp, first(day ORDER BY prcp DESC, day) AS record_day
    FROM ${daily_amounts}
    GROUP BY station
    HAVING count(*) >= 365
)
SELECT DISTINCT update_id, station, date, value, record_prcp, record_day
FROM observation_updates JOIN records USING (station)
WHERE change_type IN ('insert', 'update') AND element = 'PRCP' AND qflag IS NULL
  AND value > record_prcp
