SELECT country, yy, count(DISTINCT station) FILTER (avg_prcp IS NOT NULL) AS n_stations,
       avg(avg_prcp) AS avg_prcp
FROM ${yearly_means} JOIN ${country_entries} USING (code)
GROUP BY country, yy
