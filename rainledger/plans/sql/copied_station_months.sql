SELECT station, yy, mm, min(station) OVER copies AS first_station,
       count(*) OVER copies AS n_stations, total
FROM ${month_totals}
WHERE len([amount FOR amount IN amounts IF amount > 0]) >= 3
WINDOW copies AS (PARTITION BY yy, mm, amounts)
QUALIFY n_stations >= 2
