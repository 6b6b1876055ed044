WITH known AS (
    SELECT station, day, value
    FROM ${winners} JOIN ${real_dates} USING (date)
    WHERE element = 'PRCP' AND change_type <> 'delete' AND qflag IS NULL AND value >= 0
), runs AS (
    SELECT station, max(day) AS run_end, count(*)::INTEGER AS n_days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY station ORDER BY day)::INTEGER AS run
          FROM known
          WHERE value < 10)
    GROUP BY station, run
)
SELECT station, last_day, coalesce(max(n_days) FILTER (run_end = last_day), 0) AS streak_days,
       coalesce(max(n_days), 0) AS longest_streak
FROM (SELECT station, max(day) AS last_day FROM known GROUP BY station)
LEFT JOIN runs USING (station)
GROUP BY station, last_day
