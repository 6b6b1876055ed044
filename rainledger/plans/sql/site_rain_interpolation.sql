WITH sites AS (
    SELECT DISTINCT request_id, yy, latitude, longitude
    FROM forecast_requests
    WHERE yy IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT isnan(latitude + longitude)
), observed AS (
    SELECT * FROM ${yearly_means} JOIN ${positions} USING (station) WHERE avg_prcp IS NOT NULL
), nearby AS (
    SELECT *, row_number() OVER (
                  PARTITION BY request_id ORDER BY round(distance_km, 9), station) AS place
    FROM (SELECT request_id, station, avg_prcp, ${great_circle_km} AS distance_km
          FROM sites AS a JOIN observed AS b USING (yy))
    WHERE distance_km <= 200
    QUALIFY place <= 5
)
SELECT request_id, count(station)::INTEGER AS n_stations,
       arg_min(station, place) AS nearest_station,
       sum(avg_prcp / pow(greatest(distance_km, 1), 2)) / sum(1 / pow(greatest(distance_km, 1), 2))
           AS estimate
FROM sites LEFT JOIN nearby USING (request_id)
GROUP BY request_id
