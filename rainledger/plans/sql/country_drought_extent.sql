SELECT country, yy, mm, count(DISTINCT station) AS n_rated,
       count(DISTINCT station) FILTER (is_dry) AS n_dry, n_dry / n_rated AS dry_share
FROM ${rated_months} JOIN ${country_entries} ON code = left(station, 2)
GROUP BY country, yy, mm
