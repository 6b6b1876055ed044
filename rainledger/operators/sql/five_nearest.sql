-- The five nearest others within 100 km, among the rows of a table named placed.
SELECT station,
       row_number() OVER (PARTITION BY station ORDER BY round(distance_km, 9), neighbour)::INTEGER
           AS place,
       neighbour, distance_km
FROM (SELECT a.station, b.station AS neighbour, ${great_circle_km} AS distance_km
      FROM placed AS a JOIN placed AS b ON a.station <> b.station)
WHERE distance_km <= 100
QUALIFY place <= 5
