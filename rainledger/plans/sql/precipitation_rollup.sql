SELECT coalesce(code, 'all') AS code, coalesce(yy::VARCHAR, 'all') AS period,
       count(DISTINCT station) AS n_stations, count(*) AS n_station_years, avg(avg_prcp) AS avg_prcp
FROM ${yearly_means} AS means
WHERE avg_prcp IS NOT NULL
GROUP BY CUBE (means.code, yy)
HAVING count(*) > 0
