WITH years AS ${full_years},
     lines AS (SELECT station, count(*)::INTEGER AS n_years, regr_slope(avg_prcp, yy) AS slope
               FROM years
               GROUP BY station
               HAVING count(*) >= 5)
SELECT station, n_years, slope,
       median((later.avg_prcp - earlier.avg_prcp) / (later.yy - earlier.yy)) AS median_slope,
       sum(sign(later.avg_prcp - earlier.avg_prcp))::BIGINT AS s_stat
FROM lines JOIN years AS earlier USING (station) JOIN years AS later USING (station)
WHERE earlier.yy < later.yy
GROUP BY ALL
