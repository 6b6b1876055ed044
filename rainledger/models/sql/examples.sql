SELECT station, code, yy, line_id, avg_prcp, latitude, longitude,
       ('0x' || left(md5('0|' || station || '|' || yy), 8))::BIGINT AS draw
FROM ${yearly_means} JOIN ${station_entries} USING (station)
WHERE avg_prcp IS NOT NULL
