SELECT station, latitude, longitude,
       least(71, floor((latitude + 90) / 2.5))::INTEGER AS grid_row,
       floor((longitude + 180) / 2.5)::INTEGER % 144 AS grid_col
FROM ${station_entries}
QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_id DESC) = 1
