WITH weighted AS (
    SELECT *, cos(radians(grid_row * 2.5 - 88.75))
                  / count(*) OVER (PARTITION BY yy, grid_row, grid_col) AS weight
    FROM ${yearly_means} JOIN ${positions} USING (station)
    WHERE avg_prcp IS NOT NULL
)
SELECT yy, count(*) AS n_stations, count(DISTINCT (grid_row, grid_col)) AS n_cells,
       avg(avg_prcp) AS station_mean, sum(weight * avg_prcp) / sum(weight) AS area_mean
FROM weighted
GROUP BY yy
