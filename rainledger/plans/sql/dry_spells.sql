WITH days AS ${daily_amounts},
     dry AS (SELECT *, day - row_number() OVER (PARTITION BY station ORDER BY day)::INTEGER AS spell
             FROM days
             WHERE prcp < 10),
     spells AS (SELECT station, min(day) AS first_day, max(day) AS last_day,
                       count(*)::INTEGER AS n_days
                FROM dry
                GROUP BY station, spell
                HAVING count(*) >= 15)
SELECT spells.*, days.day IS NOT NULL AS ended_by_rain
FROM spells LEFT JOIN days ON days.station = spells.station AND days.day = last_day + 1
