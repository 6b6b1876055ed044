WITH periods AS (
    SELECT station, day, sum(prcp) OVER recent AS total
    FROM ${daily_amounts}
    WINDOW recent AS (PARTITION BY station ORDER BY day
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
    QUALIFY count(*) OVER recent = 90
)
SELECT station, year(day)::INTEGER AS yy, count(*)::INTEGER AS n_windows, avg(total) AS mean_total,
       min(total)::BIGINT AS min_total, first(day ORDER BY total, day) AS last_day
FROM periods
GROUP BY ALL
