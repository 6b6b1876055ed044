SELECT grid_row, grid_col, yy, count(*) AS n_stations, avg(means.avg_prcp) AS avg_prcp,
       min(means.avg_prcp) AS min_prcp, max(means.avg_prcp) AS max_prcp
FROM ${yearly_means} AS means JOIN ${positions} USING (station)
WHERE means.avg_prcp IS NOT NULL
GROUP BY grid_row, grid_col, yy
