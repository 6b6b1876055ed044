WITH normals AS (
    SELECT station, mm, count(*)::INTEGER AS n_years, avg(total) AS normal,
           stddev_samp(total) AS sd, median(total::DOUBLE) AS median
    FROM ${month_totals}
    GROUP BY station, mm
    HAVING count(*) >= 5
)
SELECT *, if(count(*) OVER own = 12, normal / nullif(sum(normal) OVER own, 0), NULL)
           AS share_of_year
FROM normals
WINDOW own AS (PARTITION BY station)
