SELECT round(avg_prcp) AS avg_prcp, station, yy, latitude, longitude
FROM ${yearly_means} JOIN ${station_entries} USING (station)
