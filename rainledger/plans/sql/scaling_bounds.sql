SELECT 'training' AS source, (SELECT count(*) FROM ${examples}) AS n_rows, min_prcp, max_prcp,
       min_latitude, max_latitude, min_longitude, max_longitude, 0::BIGINT AS n_outside
FROM ${ridge_bounds}
UNION ALL
SELECT 'catalogue', count(*), NULL, NULL,
       min(latitude), max(latitude), min(longitude), max(longitude),
       count(*) FILTER (latitude < min_latitude OR latitude > max_latitude
                        OR longitude < min_longitude OR longitude > max_longitude)
FROM ${station_entries}, ${ridge_bounds}
