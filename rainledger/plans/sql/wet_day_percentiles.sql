WITH wet AS (
    SELECT station, count(*) AS n_wet, list(prcp ORDER BY prcp) AS amounts
    FROM ${daily_amounts}
    WHERE prcp >= 10
    GROUP BY station
), ranked AS (
    SELECT *, amounts[(n_wet * 50 + 99) // 100] AS p50, amounts[(n_wet * 95 + 99) // 100] AS p95,
           amounts[(n_wet * 99 + 99) // 100] AS p99
    FROM wet
)
SELECT station, n_wet, p50, p95, p99,
       list_sum([if(amount > p95, amount, 0) FOR amount IN amounts]) / list_sum(amounts)
           AS very_wet_share
FROM ranked
