SELECT code, yy, side,
       row_number() OVER (
           PARTITION BY code, yy, side ORDER BY direction * avg_prcp, station)::INTEGER
           AS place,
       station, avg_prcp
FROM ${full_years}, (VALUES ('driest', 1), ('wettest', -1)) AS sides(side, direction)
QUALIFY place <= 3
