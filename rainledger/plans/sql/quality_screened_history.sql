SELECT m.code, m.yy, count(*) AS n_raw, avg(m.avg_prcp) AS raw_prcp,
       count(f.avg_prcp) AS n_screened, avg(f.avg_prcp) AS screened_prcp
FROM ${yearly_means} AS m LEFT JOIN ${full_years} AS f USING (station, yy)
WHERE m.avg_prcp IS NOT NULL
GROUP BY ALL
