SELECT station, latitude, longitude FROM ${station_entries}
