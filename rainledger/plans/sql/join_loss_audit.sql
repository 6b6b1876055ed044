WITH years AS (SELECT station, count(*) AS n FROM ${yearly_means} GROUP BY station),
     entries AS (SELECT station, count(*) AS n FROM ${station_entries} GROUP BY station),
     codes AS (SELECT code, count(*) AS n FROM ${country_entries} GROUP BY code)
SELECT station, coalesce(years.n, 0) AS n_years, coalesce(entries.n, 0) AS n_station_entries,
       coalesce(codes.n, 0) AS n_country_entries,
       n_years > 0 AND (n_station_entries = 0 OR n_country_entries = 0) AS dropped,
       n_station_entries > 1 OR n_country_entries > 1 AS multiplied
FROM years FULL JOIN entries USING (station) LEFT JOIN codes ON code = left(station, 2)
