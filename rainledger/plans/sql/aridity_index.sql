WITH days AS (
    SELECT station, year(obs_date)::INTEGER AS yy, round(prcp_mm * 10) AS prcp,
           round(tmax_c * 10) AS high, round(tmin_c * 10) AS low
    FROM ${daily_weather_table}
    WHERE prcp_mm + tmax_c + tmin_c IS NOT NULL
)
SELECT station, yy, count(*)::INTEGER AS n_days, sum(prcp) / 10 AS rain_mm,
       avg(high + low) / 20 AS temp_c, if(temp_c > -10, rain_mm / (temp_c + 10), NULL) AS aridity,
       (count(*) FILTER (high >= 300 AND prcp < 10))::INTEGER AS hot_dry_days
FROM days
GROUP BY station, yy
HAVING count(*) >= 330
