WITH years AS (
    SELECT *, count(*) OVER (PARTITION BY station) AS n FROM ${full_years} QUALIFY n >= 8
), splits AS (
    SELECT cut.station, cut.n, cut.yy AS break_year,
           abs(sum(sign(later.avg_prcp - earlier.avg_prcp)))::BIGINT AS k_stat,
           avg(earlier.avg_prcp) AS mean_before, avg(later.avg_prcp) AS mean_after
    FROM years AS cut
    JOIN years AS earlier ON earlier.station = cut.station AND earlier.yy < cut.yy
    JOIN years AS later ON later.station = cut.station AND later.yy >= cut.yy
    GROUP BY ALL
)
SELECT station, n::INTEGER AS n_years, break_year, k_stat, mean_before, mean_after,
       least(1, 2 * exp(-6 * pow(k_stat, 2) / (pow(n, 3) + pow(n, 2)))) AS p_value
FROM splits
QUALIFY row_number() OVER (PARTITION BY station ORDER BY k_stat DESC, break_year) = 1
