SELECT 3.0::DOUBLE AS span, 1990 AS min_year, 2050 AS max_year,
       min(avg_prcp) AS min_prcp, max(avg_prcp) AS max_prcp,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM ${examples}
