SELECT station, yy, line_id, y AS label, x1 AS x_year, x2 AS x_latitude, x3 AS x_longitude, is_train
FROM ${ridge_examples}
