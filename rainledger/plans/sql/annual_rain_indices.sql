WITH days AS (
    SELECT *, if(count(*) OVER recent = 5, sum(prcp) OVER recent, NULL) AS five_days
    FROM ${daily_amounts}
    WINDOW recent AS (PARTITION BY station, year(day) ORDER BY day
                      RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
)
SELECT station, year(day)::INTEGER AS yy, count(*)::INTEGER AS n_days, sum(prcp)::BIGINT AS total,
       (count(*) FILTER (prcp >= 10))::INTEGER AS wet_days,
       (count(*) FILTER (prcp >= 100))::INTEGER AS heavy_days,
       avg(prcp) FILTER (prcp >= 10) AS intensity, max(prcp) AS max_1day,
       max(five_days)::BIGINT AS max_5day
FROM days
GROUP BY ALL
