WITH unscaled AS (
    SELECT *, 3 AS span, 1990 AS min_year, 2050 AS max_year,
           min(avg_prcp) OVER () AS min_prcp, max(avg_prcp) OVER () AS max_prcp,
           min(latitude) OVER () AS min_latitude, max(latitude) OVER () AS max_latitude,
           min(longitude) OVER () AS min_longitude, max(longitude) OVER () AS max_longitude
    FROM ${yearly_mean_refresh} JOIN ${station_entries} USING (station)
    WHERE avg_prcp IS NOT NULL
), fit_rows AS (
    SELECT *, 0 AS fit, 10 AS penalty, 1 AS constant FROM ${scaled_rows}
)
SELECT n_fitted AS n_examples, w_year, w_latitude, w_longitude, intercept FROM ${linear_fits}
