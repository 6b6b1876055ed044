SELECT * REPLACE (1.0::DOUBLE AS span, 1950 AS min_year,
                  round(min_prcp) AS min_prcp, round(max_prcp) AS max_prcp)
FROM ${ridge_bounds}
