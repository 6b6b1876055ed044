WITH dry AS (
    SELECT *, month - row_number() OVER (PARTITION BY station ORDER BY month) AS event
    FROM ${rated_months}
    WHERE is_dry
)
SELECT station, min(yy * 100 + mm) AS first_month, max(yy * 100 + mm) AS last_month,
       count(*)::INTEGER AS n_months, sum(normal - total) AS deficit
FROM dry
GROUP BY station, event
HAVING count(*) >= 3
