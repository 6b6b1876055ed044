WITH driest AS (
    SELECT station, mm AS driest
    FROM ${month_totals}
    GROUP BY station, mm
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY avg(total), mm) = 1
), water_years AS (
    SELECT station, yy, mm, if(mm < driest, yy - 1, yy) * 100 + driest AS first_month
    FROM ${month_totals} JOIN driest USING (station)
    QUALIFY count(*) OVER (PARTITION BY station, first_month) = 12
), days AS (
    SELECT station, first_month, day,
           sum(prcp) OVER (PARTITION BY station, first_month)::BIGINT AS total,
           sum(prcp) OVER (PARTITION BY station, first_month ORDER BY day) AS so_far
    FROM (SELECT *, year(day) AS yy, month(day) AS mm FROM ${daily_amounts})
    JOIN water_years USING (station, yy, mm)
)
SELECT station, first_month, total,
       min(day) FILTER (100 * so_far >= 15 * total) AS first_day,
       min(day) FILTER (100 * so_far >= 85 * total) AS last_day,
       (last_day - first_day + 1)::INTEGER AS n_days
FROM days
WHERE total > 0
GROUP BY station, first_month, total
