SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INTEGER AS date
FROM range(DATE '1700-01-01', DATE '3000-01-01', INTERVAL 1 DAY) AS calendar(day)
