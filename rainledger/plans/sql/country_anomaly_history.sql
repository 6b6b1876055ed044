WITH usual AS (
    SELECT station, avg(avg_prcp) AS usual
    FROM ${full_years}
    GROUP BY station
    HAVING count(*) >= 5 AND usual > 0
)
SELECT country, yy, count(DISTINCT station) AS n_stations,
       avg(100 * avg_prcp / usual) AS percent_of_usual
FROM ${full_years} JOIN usual USING (station) JOIN ${country_entries} USING (code)
GROUP BY country, yy
