WITH dated AS (SELECT * FROM observations LEFT JOIN ${real_dates} USING (date)),
     counts AS (SELECT station, element, count(*) AS n_rows, count(*) - count(value) AS n_null,
                       count(qflag) AS n_flagged, count(*) - count(day) AS n_bad_dates
                FROM dated
                GROUP BY ALL),
     gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY station, element ORDER BY day) - 1 AS gap
              FROM (SELECT DISTINCT station, element, day
                    FROM dated
                    WHERE day IS NOT NULL AND value IS NOT NULL))
SELECT station, element, n_rows, n_null, n_flagged, n_bad_dates, count(day) AS n_days,
       min(day) AS first_day, max(day) AS last_day,
       if(count(day) > 0, coalesce(max(gap), 0), NULL)::INTEGER AS longest_gap
FROM counts LEFT JOIN gaps USING (station, element)
GROUP BY ALL
