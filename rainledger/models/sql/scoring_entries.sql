SELECT *, left(station, 2) AS code, NULL::DOUBLE AS avg_prcp FROM ${station_entries}
