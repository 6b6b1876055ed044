SELECT country, yy, n_stations, avg_prcp FROM ${full_name_history}
