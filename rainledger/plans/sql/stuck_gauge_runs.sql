WITH marked AS (
    SELECT *, (day - 1, prcp) IS DISTINCT FROM lag((day, prcp)) OVER days AS starts_run
    FROM ${daily_amounts}
    WINDOW days AS (PARTITION BY station ORDER BY day)
), numbered AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY station ORDER BY day) AS run FROM marked
)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days, prcp
FROM numbered
WHERE prcp > 0
GROUP BY station, run, prcp
HAVING count(*) >= 5
