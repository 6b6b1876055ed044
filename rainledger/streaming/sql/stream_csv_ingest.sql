SELECT element, yy, count(*) AS n_rows, count(DISTINCT station) AS n_stations,
       count(value) AS n_values, sum(value)::BIGINT AS value_sum
FROM ${observation_csv_ingest}
GROUP BY element, yy
