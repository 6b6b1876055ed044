-- Scales the rows of a table named unscaled by the span and bounds that each of them carries.
SELECT *,
       if(max_prcp = min_prcp, 0, span * (avg_prcp - min_prcp) / (max_prcp - min_prcp)) AS y,
       if(max_year = min_year, 0, span * (yy - min_year) / (max_year - min_year)) AS x1,
       if(max_latitude = min_latitude, 0,
          span * (latitude - min_latitude) / (max_latitude - min_latitude)) AS x2,
       if(max_longitude = min_longitude, 0,
          span * (longitude - min_longitude) / (max_longitude - min_longitude)) AS x3
FROM unscaled
